"""Model features of decks and what their labels rest on, worked out for a batch of decks at a time.

Spark interprets functions over the cards of a deck one by one, which costs most
where every battle needs hundreds of values. Here each batch of decks becomes one
table of held cards, and every value is an array operation over it. The rules are
those of ``crownlens.functions.decks``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crownlens.functions import rules as R
from crownlens.functions.decks import keyword_cards
from crownlens.sources.catalog import CardLookup


#: Pairs of decks that are scored at once: their features fit a core's cache.
BLOCK = 1024


class CardTable:
    """Known card ids in order, each with its cost if the catalog gives one."""

    def __init__(self, lookup: CardLookup, more: list[int] = ()):
        self.ids = np.array(sorted({*lookup.name, *more}), dtype=np.int64)
        self.cost = np.array([lookup.cost.get(int(i), 0) for i in self.ids] + [0], dtype=np.float64)
        self.has_cost = np.array([int(i) in lookup.cost for i in self.ids] + [False], dtype=np.float64)

    def places(self, ids: list[int]) -> np.ndarray:
        return np.searchsorted(self.ids, np.array(ids, dtype=np.int64))

    def groups(self, groups: list[list[int]]) -> np.ndarray:
        """One column for each group of ids, with 1 for its cards."""
        out = np.zeros((len(self.ids) + 1, len(groups)), dtype=np.float32)
        for g, ids in enumerate(groups):
            out[self.places(ids), g] = 1
        return out

    def read(self, decks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which cards each deck holds, the sum of its known costs and their number.

        The last column of the first stands for all cards that the table lacks.
        """
        sizes = decks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(decks)), sizes)
        cards = decks.flatten()
        if cards.null_count:
            row, cards = row[cards.is_valid().to_numpy(zero_copy_only=False)], cards.drop_null()
        cards = cards.to_numpy(zero_copy_only=False)
        place = np.searchsorted(self.ids, cards)
        if len(self.ids):
            place[self.ids[np.minimum(place, len(self.ids) - 1)] != cards] = len(self.ids)
        held = np.zeros((len(decks), len(self.ids) + 1), dtype=np.float32)
        held[row, place] = 1
        total, known = (np.bincount(row, weights=w[place], minlength=len(decks)) for w in (self.cost, self.has_cost))
        return held, total, known


def name_facts(cards: Column, lookup: CardLookup) -> Column:
    """What ``decks.name_cascade`` asks of a deck: its mean ``cost``, if known, and for each keyword group whether it has a card of it."""
    table, groups = CardTable(lookup), keyword_cards(lookup)
    wanted = table.groups(list(groups.values()))

    def facts(decks: pa.Array) -> pa.Array:
        held, total, known = table.read(decks)
        cost = pa.array(total / np.maximum(known, 1), mask=known == 0)
        return pa.StructArray.from_arrays([cost, *(pa.array(has) for has in (held @ wanted > 0).T)], ["cost", *groups])

    return _once(facts, f"cost double, {', '.join(f'{g} boolean' for g in groups)}")(cards)


def _archetypes(held: np.ndarray, mean: np.ndarray, table: CardTable) -> np.ndarray:
    """One column for each of ``rules.ARCHETYPES``, as ``decks.archetype_by_id`` labels the decks."""
    has = {i: held[:, table.places([i])[0]] > 0 for i in _RULE_CARDS}
    beatdown = [R.GOLEM, R.GIANT, R.LAVA_HOUND, R.ELIXIR_GOLEM, R.ELECTRO_GIANT]
    bridge = [R.DARK_PRINCE, R.PRINCE, R.MEGA_KNIGHT, R.WALL_BREAKERS]
    rules = [
        (mean <= 3.0) & has[R.HOG_RIDER],
        np.any([has[i] for i in beatdown], axis=0),
        has[R.X_BOW] | has[R.MORTAR],
        has[R.GOBLIN_BARREL] & (has[R.PRINCESS] | has[R.GOBLIN_GANG]),
        np.sum([has[i] for i in bridge], axis=0) >= 2,
        has[R.GRAVEYARD],
        has[R.MINER] & (mean <= 3.5),
        has[R.BALLOON],
        has[R.SPARKY],
        mean > 4.0,
    ]
    return np.eye(len(R.ARCHETYPES))[np.select(rules, range(len(rules)), len(rules))]


_RULE_CARDS = [
    R.HOG_RIDER, R.GOLEM, R.GIANT, R.LAVA_HOUND, R.ELIXIR_GOLEM, R.ELECTRO_GIANT, R.X_BOW, R.MORTAR, R.GOBLIN_BARREL, R.PRINCESS,
    R.GOBLIN_GANG, R.DARK_PRINCE, R.PRINCE, R.MEGA_KNIGHT, R.WALL_BREAKERS, R.GRAVEYARD, R.MINER, R.BALLOON, R.SPARKY,
]


def feature_matrix(lookup: CardLookup, vocab: list[int]) -> Callable[[pa.Array, pa.Array], np.ndarray]:
    """A function from player and opposing decks to the values of ``features.feature_names(vocab)``, one row for each pair.

    Without an opposing deck its features and the differences are 0. Values that
    the catalog can't give are NaN.
    """
    pairs = [(a, b) for _, a, b in R.SYNERGY_COMBOS]
    table = CardTable(lookup, [*vocab, *_RULE_CARDS, *(i for pair in pairs for i in pair)])
    flags, first, second = table.places(vocab), table.places([a for a, _ in pairs]), table.places([b for _, b in pairs])
    costs = [lambda v: v <= 3, lambda v: v == 4, lambda v: v >= 5, lambda v: v <= 2]
    groups = table.groups([[i for i, v in lookup.cost.items() if fits(v)] for fits in costs] + [lookup.ids_of_type(t) for t in ("troop", "spell", "building")])

    order = [R.PROFILE_FEATURES.index(source) for _, source in R.DIFF_FEATURES]

    def side(decks: pa.Array) -> tuple[np.ndarray, ...]:
        held, total, known = table.read(decks)
        mean = np.divide(total, known, out=np.full(len(decks), np.nan), where=known > 0)
        counts = (held @ groups).astype(np.float64)
        profile = np.column_stack([mean, counts[:, :4], counts[:, 3] / 8.0, counts[:, 4:]])
        if lookup.empty:
            profile[:] = np.nan
        return held[:, flags], profile, _archetypes(held, mean, table), held[:, first] * held[:, second]

    def values(players: pa.Array, opponents: pa.Array) -> np.ndarray:
        mine, theirs = side(players), side(opponents)
        difference = mine[1] - theirs[1]
        columns = [part for both in zip(mine, theirs) for part in both]
        alone = opponents.is_null().to_numpy(zero_copy_only=False)
        if alone.any():
            for part in (*theirs, difference):
                part[alone] = 0
        return np.concatenate([*columns, difference[:, order]], axis=1, dtype=np.float64)

    return values


def feature_values(player: Column, opponent: Column, lookup: CardLookup, vocab: list[int], fill_nulls: bool = True) -> Column:
    """The rows of ``feature_matrix`` as ``array<double>``. Unknown values are NULL, or 0 with ``fill_nulls``."""
    matrix = feature_matrix(lookup, vocab)

    def values(players: pa.Array, opponents: pa.Array) -> pa.Array:
        out = matrix(players, opponents)
        unknown = np.isnan(out)
        if fill_nulls:
            out[unknown] = 0
        ends = np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(out.ravel(), mask=None if fill_nulls else unknown.ravel()))

    return _once(values, "array<double>")(player, opponent)


def deck_scores(player: Column, opponent: Column, lookup: CardLookup, vocab: list[int], score: Callable[[np.ndarray], np.ndarray]) -> Column:
    """What ``score`` makes of the features of each pair of decks, which never leave the batch they are worked out in."""
    matrix = feature_matrix(lookup, vocab)

    def scores(players: pa.Array, opponents: pa.Array) -> pa.Array:
        out = np.empty(len(players))
        for low in range(0, len(players), BLOCK):
            features = matrix(players.slice(low, BLOCK), opponents.slice(low, BLOCK))
            features[np.isnan(features)] = 0
            out[low : low + BLOCK] = score(features)
        return pa.array(out)

    return _once(scores, "double")(player, opponent)


def _once(function, result: str):
    """A batch function that Spark doesn't run again for each later filter or column that reads its result."""
    return F.arrow_udf(function, result).asNondeterministic()

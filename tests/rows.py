"""Raw battle rows built for tests. Tags, times and decks are made up for the tests."""

from __future__ import annotations

DECK_A = ["26000000", "26000001", "26000002", "26000003", "26000004", "26000005", "26000006", "26000007"]
DECK_B = ["26000010", "26000011", "26000012", "26000013", "26000014", "26000015", "26000016", "26000017"]


def raw_row(time="20240305T101112.000Z", mode="72000006", t1="#AAAAAAAAA", tr1="5000", c1="3", deck1=None,
            t2="#BBBBBBBBB", tr2="5100", c2="1", deck2=None, source="battles_2024-03-05.csv"):
    d1 = list(deck1 or DECK_A)
    d2 = list(deck2 or DECK_B)
    return (time, mode, t1, tr1, c1, *d1, t2, tr2, c2, *d2, source)

"""Default rule tables for the deck game.

Rules are plain data handed to the operators, so callers can pass their own.
Card ids are the game's: 26xxxxxx troops, 27xxxxxx buildings, 28xxxxxx spells.
"""

from __future__ import annotations

# Archetype labels in canonical order; ties anywhere go to the earlier label.
ARCHETYPES = [
    "Cycle",
    "Beatdown",
    "Siege",
    "Bait",
    "Bridge Spam",
    "Graveyard",
    "Miner Control",
    "Loon",
    "Sparky",
    "Control",
    "Unknown",
]
KNOWN_ARCHETYPES = ARCHETYPES[:-1]


def snake(label: str) -> str:
    return label.lower().replace(" ", "_")


# Card ids used by the id-based archetype cascade.
HOG_RIDER = 26000021
GOLEM, GIANT, LAVA_HOUND, ELIXIR_GOLEM, ELECTRO_GIANT = 26000009, 26000003, 26000029, 26000067, 26000085
X_BOW, MORTAR = 27000008, 27000002
GOBLIN_BARREL, PRINCESS, GOBLIN_GANG = 28000004, 26000026, 26000041
DARK_PRINCE, PRINCE, MEGA_KNIGHT, WALL_BREAKERS = 26000027, 26000016, 26000055, 26000058
GRAVEYARD, MINER, BALLOON, SPARKY = 28000010, 26000032, 26000006, 26000033

# Name keywords of the name-based archetype cascade (lower-case substrings).
NAME_CASCADE = {
    "cycle": ["hog rider", "miner", "wall breakers"],
    "beatdown": ["golem", "giant", "lava hound"],
    "siege": ["x-bow", "mortar"],
    "bait": ["goblin barrel", "princess"],
    "bridge_spam": ["royal giant", "pekka", "bandit", "battle ram"],
    "graveyard": ["graveyard"],
    "loon": ["balloon"],
    "sparky": ["sparky"],
    "miner_control": ["miner"],
}

# Two-card combinations flagged for every deck, in column order.
SYNERGY_COMBOS = [
    ("hog_ice_spirit", 26000021, 26000030),
    ("hog_ice_golem", 26000021, 26000038),
    ("golem_night_witch", 26000009, 26000048),
    ("golem_lightning", 26000009, 28000007),
    ("lava_balloon", 26000029, 26000006),
    ("lava_night_witch", 26000029, 26000048),
    ("graveyard_poison", 28000010, 28000009),
    ("graveyard_freeze", 28000010, 28000005),
    ("goblin_barrel_princess", 28000004, 26000026),
    ("giant_graveyard", 26000003, 28000010),
    ("balloon_freeze", 26000006, 28000005),
    ("xbow_ice_spirit", 27000008, 26000030),
    ("miner_wall_breakers", 26000032, 26000058),
    ("miner_poison", 26000032, 28000009),
    ("mega_knight_balloon", 26000055, 26000006),
    ("sparky_rage", 26000033, 28000002),
    ("electro_giant_lightning", 26000085, 28000007),
    ("dark_prince_prince", 26000027, 26000016),
]
SYNERGY_NAMES = [name for name, _, _ in SYNERGY_COMBOS]

# Deck-difference features, player minus opponent, in column order.
DIFF_FEATURES = [
    ("elixir_difference", "avg_elixir"),
    ("cycle_difference", "cycle_cards"),
    ("cycle_ratio_diff", "cycle_ratio"),
    ("low_cost_diff", "low_cost_cards"),
    ("medium_cost_diff", "medium_cost_cards"),
    ("high_cost_diff", "high_cost_cards"),
    ("troop_count_diff", "troop_count"),
    ("spell_count_diff", "spell_count"),
    ("building_count_diff", "building_count"),
]

# Deck summary values per side, in feature order.
PROFILE_FEATURES = [
    "avg_elixir",
    "low_cost_cards",
    "medium_cost_cards",
    "high_cost_cards",
    "cycle_cards",
    "cycle_ratio",
    "troop_count",
    "spell_count",
    "building_count",
]

# Name keywords of event and placeholder cards that are never played.
BANNED_NAME_KEYWORDS = ["super ", "santa ", "terry", "party", "evolved ", "evolution", "mirror mode", "placeholder"]

# Card-pair synergies for deck notes, as exact lower-case names, in priority order.
SYNERGY_NOTE_PAIRS = [
    ("hog rider", "earthquake"),
    ("hog rider", "ice spirit"),
    ("hog rider", "skeletons"),
    ("balloon", "freeze"),
    ("balloon", "lava hound"),
    ("miner", "wall breakers"),
    ("miner", "poison"),
    ("graveyard", "poison"),
    ("graveyard", "mirror"),
    ("golem", "night witch"),
    ("golem", "baby dragon"),
    ("giant", "inferno dragon"),
    ("pekka", "battle ram"),
    ("royal giant", "fisherman"),
    ("goblin barrel", "princess"),
    ("goblin barrel", "goblins"),
    ("princess", "inferno tower"),
    ("x-bow", "tesla"),
    ("mortar", "tornado"),
    ("fireball", "tornado"),
    ("lightning", "pekka"),
    ("inferno dragon", "tornado"),
    ("cannon", "archers"),
    ("inferno tower", "hog rider"),
    ("tesla", "miner"),
    ("electro giant", "tornado"),
    ("three musketeers", "elixir collector"),
    ("pekka", "electro wizard"),
    ("mega knight", "inferno dragon"),
    ("royal hogs", "earthquake"),
    ("prince", "dark prince"),
    ("sparky", "goblin giant"),
    ("miner", "bats"),
    ("ram rider", "bandit"),
    ("goblin barrel", "rocket"),
    ("lava hound", "skeleton dragons"),
    ("elite barbarians", "rage"),
    ("giant", "sparky"),
]

# Card-name groups used by the counter and weakness rules.
SWARM = ["barbarians", "night witch", "goblin gang", "skeleton army", "minion horde"]
AIR = ["balloon", "lava hound", "baby dragon", "inferno dragon"]
ANTI_AIR = ["archers", "hunter", "tesla", "inferno tower", "inferno dragon", "baby dragon", "wizard"]
SPLASH = ["bomber", "baby dragon", "valkyrie", "bowler", "wizard", "executioner", "tornado", "fireball"]
TOWERS = ["inferno tower", "tesla", "cannon", "bomb tower"]

# Cross-deck counter rules in priority order: (player condition, opponent
# condition), each ("any", names) or ("none", names).
COUNTER_RULES = [
    (("any", ["golem", "giant", "electro giant", "lava hound"]), ("any", ["inferno tower"])),
    (("any", SWARM), ("any", ["poison"])),
    (("any", ["graveyard"]), ("any", ["poison"])),
    (("any", AIR), ("none", ANTI_AIR)),
    (("none", ANTI_AIR), ("any", AIR)),
    (("any", ["goblin barrel", "goblins", "skeletons", "goblin gang", "princess", "dart goblin", "minions"]), ("any", SPLASH)),
    (("any", SPLASH + ["rocket"]), ("any", SWARM + ["goblins"])),
    (("any", ["hog rider"]), ("any", ["hog rider"])),
    (("any", ["balloon"]), ("any", ["balloon"])),
    (("any", ["zap", "electro wizard", "electro spirit", "electro dragon", "lightning"]), ("any", ["inferno tower", "inferno dragon"])),
    (("any", ["pekka"]), ("any", ["golem", "giant", "electro giant", "royal giant", "mega knight"])),
    (("any", ["golem", "giant", "electro giant"]), ("any", ["pekka"])),
    (("any", ["earthquake"]), ("any", TOWERS + ["x-bow", "mortar"])),
    (("any", ["royal giant"]), ("any", ["x-bow", "mortar"])),
    (("any", ["x-bow", "mortar"]), ("any", ["royal giant"])),
    (("any", ["the log", "barbarian barrel"]), ("any", ["goblin barrel"])),
    (("any", ["goblin barrel"]), ("none", ["the log", "barbarian barrel", "tornado"])),
    (("any", ["hog rider", "ram rider", "battle ram", "royal hogs"]), ("none", TOWERS + ["goblin cage", "tombstone"])),
    (("any", ["rocket"]), ("any", ["x-bow", "sparky", "elixir collector", "three musketeers"])),
]

# Name sets of the structural weakness rules.
WIN_CONDITIONS = [
    "balloon", "battle ram", "electro giant", "elite barbarians", "giant", "goblin barrel", "golem",
    "graveyard", "hog rider", "lava hound", "mega knight", "miner", "mortar", "pekka", "prince",
    "ram rider", "royal giant", "royal hogs", "sparky", "three musketeers", "wall breakers", "x-bow",
]
HEAVY_SPELLS = ["fireball", "lightning", "poison", "rocket"]
AIR_DEFENCE = ANTI_AIR + [
    "bats", "dart goblin", "electro dragon", "electro wizard", "executioner", "firecracker",
    "mega minion", "minion horde", "minions", "musketeer", "skeleton dragons",
]
ELIXIR_COLLECTOR = "elixir collector"

# Ordered archetype pairs (player, opponent) with a specific matchup note.
MATCHUP_NOTE_PAIRS = [
    ("Beatdown", "Siege"), ("Beatdown", "Cycle"), ("Beatdown", "Bridge Spam"), ("Beatdown", "Graveyard"),
    ("Beatdown", "Miner Control"),
    ("Siege", "Beatdown"), ("Siege", "Cycle"), ("Siege", "Bridge Spam"),
    ("Cycle", "Beatdown"), ("Cycle", "Control"), ("Cycle", "Loon"), ("Cycle", "Sparky"),
    ("Bait", "Control"), ("Bait", "Bridge Spam"), ("Bait", "Loon"),
    ("Control", "Bait"), ("Control", "Cycle"),
    ("Bridge Spam", "Beatdown"), ("Bridge Spam", "Siege"),
    ("Loon", "Cycle"), ("Loon", "Bait"),
    ("Graveyard", "Beatdown"),
    ("Miner Control", "Beatdown"),
    ("Sparky", "Cycle"),
]

# Ordered archetype pairs (winner, loser) with a specific strategy reason.
STRATEGY_REASON_PAIRS = [
    ("Cycle", "Beatdown"), ("Cycle", "Siege"),
    ("Beatdown", "Siege"), ("Beatdown", "Bait"),
    ("Siege", "Bait"), ("Siege", "Graveyard"),
    ("Bait", "Cycle"), ("Bait", "Control"),
    ("Bridge Spam", "Siege"), ("Bridge Spam", "Graveyard"),
    ("Graveyard", "Control"), ("Graveyard", "Cycle"),
    ("Miner Control", "Siege"),
    ("Loon", "Cycle"), ("Loon", "Bait"),
    ("Sparky", "Beatdown"),
    ("Control", "Bridge Spam"), ("Control", "Loon"),
]

# Card roles for attribution notes: first substring hit wins, else general.
CARD_ROLES = [
    ("win condition", ["hog", "miner", "wall breakers", "balloon", "graveyard", "ram rider", "royal hogs"]),
    ("tank", ["golem", "giant", "lava hound"]),
    ("defence", ["inferno", "tesla", "cannon", "bomb tower"]),
    ("big spell", ["poison", "fireball", "tornado", "rocket", "lightning"]),
    ("small spell", ["zap", "the log", "snowball", "barbarian barrel"]),
    ("cycle", ["skeletons", "ice spirit", "electro spirit", "bats"]),
    ("counter-push", ["mega knight", "pekka", "sparky"]),
    ("ranged", ["musketeer", "wizard", "executioner", "hunter"]),
    ("mini-tank", ["valkyrie", "knight", "ice golem"]),
    ("chip", ["princess", "dart goblin", "firecracker"]),
]

# Search spaces of the model tuning jobs.
FOREST_SPACE = {"num_trees": [100, 150], "max_depth": [10, 20, None]}
BOOSTED_SPACE = {
    "rounds": [200, 300, 500],
    "depth": [4, 6, 8, 10],
    "rate": [0.01, 0.05, 0.1],
    "row_sample": [0.7, 0.8, 1.0],
    "column_sample": [0.6, 0.8, 1.0],
    "child_weight": [1, 3, 5],
    "gamma": [0, 0.1, 0.3],
    "l1": [0, 0.1, 1],
    "l2": [1, 2, 5],
}

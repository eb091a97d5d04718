"""Default parameters: backlog profiles, treemap language groups and the run-date conventions.

These are data for the operators; callers may pass their own.
"""

from __future__ import annotations

# Treemap groups: language code -> group label, in the chart's order.
LANGUAGE_GROUPS = {
    "ara": "Arabic",
    "tur": "Turkish",
    "spa": "Latin American", "por": "Latin American", "cat": "Latin American",
    "rus": "Cyrillic", "ukr": "Cyrillic", "bul": "Cyrillic", "srp": "Cyrillic", "chu": "Cyrillic",
    "chv": "Cyrillic", "tat": "Cyrillic", "aze": "Cyrillic", "bel": "Cyrillic",
    "eng": "Roman", "fre": "Roman", "ger": "Roman", "ita": "Roman", "dut": "Roman",
    "rum": "Roman", "lat": "Roman",
}

# Sparkline canvas: x runs over [0, SPARK_WIDTH - 2], y from SPARK_HEIGHT - 4
# (lowest count) to 0 (highest).
SPARK_WIDTH = 40
SPARK_HEIGHT = 10

# Holdings locations of the default profiles.
MAIN_LOCATIONS = [
    6, 7, 13, 20, 21, 22, 24, 46, 84, 96, 138, 140, 142, 144, 163, 165, 171, 195, 197, 204, 214, 217, 221, 229, 250, 281, 287,
    372, 419, 444, 446, 448, 450, 468, 492, 523,
]
ART_LOCATIONS = [123, 129, 423, 273]

# Backlog profiles for catalogs without a profile table: name, languages, whether
# they are excluded, locations, ISBN policy, format prefix, member rule, report
# policy, whether order lines are attached, and the lookup id type.
DEFAULT_PROFILES = [
    ("roman", ["eng", "fre", "ger", "ita", "dut", "rum", "lat", "spa", "por", "cat", "pol", "hun", "cze", "swe", "nor", "fin", "dan"],
     False, MAIN_LOCATIONS, "clean", None, "standard", "members", False, "isbn"),
    ("latin", ["eng", "fre", "ger", "ita", "dut", "rum", "lat"], False, [13, 520], "raw", None, "standard", "all", False, "isbn"),
    ("latin_american", ["spa", "por", "cat"], False, MAIN_LOCATIONS, "any", None, "standard", "all", True, "isbn"),
    ("turkish", ["tur"], False, MAIN_LOCATIONS, "clean", None, "standard", "members", False, "isbn"),
    ("arabic", ["ara"], False, MAIN_LOCATIONS, "clean", None, "standard", "members_by_level", False, "isbn"),
    ("persian", ["per"], False, MAIN_LOCATIONS, "clean", None, "standard", "members", False, "isbn"),
    ("cyrillic", ["rus", "aze", "bul", "ukr", "srp", "bel", "bos", "cnr", "geo"], False, MAIN_LOCATIONS + ART_LOCATIONS,
     "clean", None, "standard", "members", False, "isbn"),
    ("greek", ["gre", "grc"], False, MAIN_LOCATIONS, "clean", None, "standard", "nonfull_or_member", False, "isbn"),
    ("hebrew", ["heb"], False, MAIN_LOCATIONS, "any", None, "standard", "all", False, "isbn"),
    ("cjk_art", ["chi", "jpn", "kor"], False, ART_LOCATIONS, "clean", None, "standard", "members", False, "isbn"),
    ("cjk", ["chi", "jpn"], False, [419, 392], "clean", None, "standard", "members", False, "isbn"),
    ("art", ["chi", "jpn", "kor"], True, ART_LOCATIONS, "clean", None, "standard", "members", False, "isbn"),
    ("dvd", ["zzz"], True, MAIN_LOCATIONS + [465], "clean", "g", "dvd", "members", False, "sn"),
    ("recap", ["zzz"], True, [419, 423], "clean", None, "recap", "members", False, "isbn"),
]

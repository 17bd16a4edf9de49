"""App label taxonomy: four motivational drivers and the psychographic class each maps to."""

DRIVER_TO_CLASS = {
    "Achievement": "PRAGMATIC",
    "Connection": "HEDONIC",
    "Escape": "HEDONIC",
    "Growth": "HEDONIC",
}
# Both are in alphabetical order, which is used to break ties between labels.
DRIVERS = tuple(DRIVER_TO_CLASS)
CLASSES = ("HEDONIC", "PRAGMATIC")

FALLBACK_DRIVER = "Achievement"

# Genres too generic to classify an app reliably, so a title keyword may override them.
# A missing genre is treated as the empty string.
AMBIGUOUS_GENRES = ("Lifestyle", "Personalization", "Tools", "NULL", "")

# Values of the classification_method column.
FALLBACK_METHOD = "default_fallback"
GENRE_METHOD = "deterministic_genre"
KEYWORD_METHODS = {driver: f"keyword_{driver.lower()}" for driver in DRIVERS}

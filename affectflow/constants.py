"""Category orders used across the library.  The three orders must not be mixed."""

# Lexicon-10: the eight Plutchik emotions, then the two polarities.
LEXICON_CATEGORIES = [
    "anger", "anticipation", "disgust", "fear", "joy",
    "sadness", "surprise", "trust", "positive", "negative",
]
# The eight emotions that can be dominant, in tie-breaking order.
EMOTIONS = LEXICON_CATEGORIES[:8]
NEUTRAL = "neutral"

# Plutchik-9 class ids 0-8 (the eight emotions plus neutral, alphabetical).
PLUTCHIK9 = [
    "anger", "anticipation", "disgust", "fear", "joy",
    "neutral", "sadness", "surprise", "trust",
]

# Ekman-7 class ids 0-6 (not alphabetical: Neutral is last).
EKMAN7 = ["Anger", "Disgust", "Fear", "Joy", "Sadness", "Surprise", "Neutral"]
EKMAN_NEUTRAL_ID = 6

# Label-map scheme names in the label_maps table.
SCHEME_PLUTCHIK9_WORDS = "plutchik9_words"
SCHEME_EKMAN7_NAMES = "ekman7_names"
SCHEME_EKMAN7_IDS = "ekman7_ids"
SCHEME_SOURCE28_NAMES = "source28_names"

DEFAULT_SEED = 42

"""Column names and schemas for the well-being reports, feature sets and messages."""

TARGET = "happiness_score"
PREDICTION = "predicted_happiness_score"
YEAR = "report_year"

# Placeholder for a country or continent that is missing or cannot be resolved.
UNKNOWN = "Unknown"

MEASURES = (TARGET, "economy", "family", "health", "freedom", "trust", "generosity")
NUMERIC_COLUMNS = ("happiness_rank", *MEASURES)
COMMON_COLUMNS = ("country", *NUMERIC_COLUMNS)
COLUMN_TYPES = {
    "country": "string",
    "happiness_rank": "int",
    **dict.fromkeys(MEASURES, "double"),
}

# Maps each common column to its header variants in the yearly files.
HEADER_ALIASES = {
    "country": ("Country", "Country or region"),
    "happiness_rank": ("Happiness Rank", "Happiness.Rank", "Overall rank"),
    "happiness_score": ("Happiness Score", "Happiness.Score", "Score"),
    "economy": (
        "Economy (GDP per Capita)",
        "Economy..GDP.per.Capita.",
        "GDP per capita",
    ),
    "family": ("Family", "Social support"),
    "health": (
        "Health (Life Expectancy)",
        "Health..Life.Expectancy.",
        "Healthy life expectancy",
    ),
    "freedom": ("Freedom", "Freedom to make life choices"),
    "trust": (
        "Trust (Government Corruption)",
        "Trust..Government.Corruption.",
        "Perceptions of corruption",
    ),
    "generosity": ("Generosity",),
}

# Fields of a message and of the alternative feature set, in serialization order.
# `a_x_b` is a product, `a_b_ratio` a ratio, and `_t1` a lagged value from the country's previous row.
FIELDS = (
    "health_x_economy",
    "freedom",
    "family",
    "health",
    "economy_t1_x_health_t1",
    "family_generosity_ratio",
    "continent",
    "happiness_score",
    "trust",
    "economy_health_ratio",
    "health_x_country_economy_mean",
    "economy",
    "family_t1_x_freedom_t1",
    "country_economy_mean",
)
FEATURE_SETS = {"primary": FIELDS[:8], "alternative": FIELDS}
FEATURES = tuple(name for name in FIELDS if name not in ("continent", TARGET))
FIELD_TYPES = {name: "string" if name == "continent" else "double" for name in FIELDS}

# Names of the lagged fields in CSV feature sets and in messages from older producers.
LEGACY_FIELD_NAMES = {
    name: name.replace("_t1", "_t-1") for name in FIELDS if "_t1" in name
}

# Maximum length of a continent label in the result table.
MAX_LABEL_LENGTH = 50

# Continents that have a one-hot indicator column in the served model.
SERVED_CONTINENTS = (
    "Asia",
    "Europe",
    "North America",
    "Oceania",
    "South America",
    "Africa",
    "Unknown",
)

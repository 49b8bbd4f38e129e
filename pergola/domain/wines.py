"""Wine dataset: eleven lab measurements and the wine type, used to predict the quality rating."""

MEASURES = (
    "fixed_acid",
    "volatile_acid",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sd",
    "total_sd",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# Total sulfur dioxide is excluded as a feature because it is highly correlated with free sulfur dioxide.
BINNED_COLUMNS = tuple(col_name for col_name in MEASURES if col_name != "total_sd")

KEY_COLUMN = "wine_key"
TYPE_COLUMN = "wine_type"
LABEL = "quality"
FEATURE_COLUMNS = (TYPE_COLUMN, *BINNED_COLUMNS)

# Deduplication key: assays that match on all of these columns describe the same wine.
ASSAY_VALUE_COLUMNS = (TYPE_COLUMN, *MEASURES, LABEL)

# Categorical encoding of the wine type; any value that is not exactly "red" is encoded as white.
TYPE_CODES = {"red": 1}
OTHER_TYPE_CODE = 2

# Maps source CSV headers to column names.
CSV_HEADERS = {
    "type": "wine_type",
    "fixed acidity": "fixed_acid",
    "volatile acidity": "volatile_acid",
    "citric acid": "citric_acid",
    "residual sugar": "residual_sugar",
    "chlorides": "chlorides",
    "free sulfur dioxide": "free_sd",
    "total sulfur dioxide": "total_sd",
    "density": "density",
    "pH": "ph",
    "sulphates": "sulphates",
    "alcohol": "alcohol",
    "quality": "quality",
}

# Fraction of synthetic wines that are red.
SYNTHETIC_RED_FRACTION = 1 / 3

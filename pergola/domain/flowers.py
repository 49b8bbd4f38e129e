"""Flower dataset: four measurements in centimetres, used to predict the variety."""

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL_COLUMN = "variety"

# Valid range (inclusive) for each measurement in new records.
VALID_RANGES = {
    "sepal_length": (4.5, 8.0),
    "sepal_width": (2.1, 4.5),
    "petal_length": (1.2, 7.0),
    "petal_width": (0.2, 2.5),
}

# Per-variety bounds for synthetic data, in MEASUREMENT_COLUMNS order.
VARIETY_BOUNDS = {
    "Setosa": ((4.5, 6.0), (2.3, 4.5), (1.2, 2.0), (0.3, 0.7)),
    "Versicolor": ((4.5, 7.5), (2.1, 3.5), (3.1, 5.5), (1.0, 1.8)),
    "Virginica": ((5.5, 8.0), (2.2, 3.8), (4.5, 7.0), (1.4, 2.5)),
}

# Maps source CSV headers to column names.
CSV_HEADERS = {name: name for name in (*MEASUREMENT_COLUMNS, LABEL_COLUMN)}

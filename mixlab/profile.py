"""Column roles, header aliases and rule thresholds of the concrete-mix profile.

This module holds data only. Operators take these as defaults and accept other
lists, so another material profile can reuse the same jobs.
"""

# The seven mix components, in kg per cubic metre, in model order.
COMPONENTS = [
    "Cement",
    "Slag",
    "FlyAsh",
    "Water",
    "Superplasticizer",
    "CoarseAggregate",
    "FineAggregate",
]

# Components plus specimen age in days: the eight base model inputs.
BASE = COMPONENTS + ["Age"]

LABEL = "Strength"

# Derived features, in model order.
DERIVED = ["Water_Cement_Ratio", "Binder", "Fine_to_Coarse_Ratio", "Total_Material_Mass"]

# The twelve model features: base inputs, then derived ones.
FEATURES = BASE + DERIVED

# Columns profiled by the exploration statistics.
PROFILE = BASE + [LABEL, "Water_Cement_Ratio", "Binder", "Fine_to_Coarse_Ratio"]

# Extra measurements of report-layout labs; never model inputs as such.
EXTRAS = ["MK", "TCM", "Water_TCM_Ratio", "VMA", "RCA_20_Down", "RCA_10_DOWN"]

# Recycled-aggregate columns zero-filled during cleaning.
RCA = ["RCA_20_Down", "RCA_10_DOWN"]

# Natural coarse aggregate fractions summed into CoarseAggregate.
NCA = ["NCA_20_DOWN", "NCA_10_DOWN"]

# Lineage columns kept as text.
TEXT_COLUMNS = ["Source", "Serial_No"]

# Normalised header key -> canonical column name (the 22 known spellings).
HEADER_ALIASES = {
    "cement": "Cement",
    "blastfurnaceslag": "Slag",
    "ggbs": "Slag",
    "flyash": "FlyAsh",
    "water": "Water",
    "superplasticizer": "Superplasticizer",
    "sp": "Superplasticizer",
    "coarseaggregate": "CoarseAggregate",
    "fineaggregate": "FineAggregate",
    "sand": "FineAggregate",
    "age": "Age",
    "concretecompressivestrength": "Strength",
    "cs": "Strength",
    "mk": "MK",
    "tcm": "TCM",
    "watertcm": "Water_TCM_Ratio",
    "vma": "VMA",
    "nca20down": "NCA_20_DOWN",
    "nca10down": "NCA_10_DOWN",
    "rca20down": "RCA_20_Down",
    "rca10down": "RCA_10_DOWN",
    "serialno": "Serial_No",
}


def header_map():
    """Aliases plus each canonical name's lower-case form mapped to itself."""
    mapping = dict(HEADER_ALIASES)
    for canonical in set(HEADER_ALIASES.values()):
        mapping.setdefault(canonical.lower(), canonical)
    return mapping


# Canonical columns of a harmonised source, in output order.
HARMONISED = ["Serial_No"] + BASE + [LABEL] + EXTRAS

# Keywords that mark the header row of a table extracted from a PDF report.
HEADER_KEYWORDS = ["serial", "cement", "flyash", "ggbs", "water", "age", "cs", "tcm"]

# Cells expected in a report row, and the slack allowed before a row is dropped.
REPORT_WIDTH = 17
REPORT_MIN_CELLS = REPORT_WIDTH - 2

# Outlier fence factors: cleaning and clipping use 3, exploration uses 1.5.
FENCE_FACTOR = 3.0
NOTEBOOK_FENCE_FACTOR = 1.5

# Plausibility audit thresholds.
WC_RATIO_MIN = 0.2
WC_RATIO_MAX = 0.8
AGE_MIN_DAYS = 1.0
AGE_MAX_DAYS = 365.0
MASS_MIN = 1000.0
MASS_MAX = 4000.0
FINE_COARSE_MIN = 0.3
FINE_COARSE_MAX = 1.5
PLASTICIZER_MIN = 0.0
PLASTICIZER_MAX = 50.0

# Input validation: water to cement ratio cap.
WC_RATIO_CAP = 1.0

# Required fields of a scoring request sample; the other components default to 0.
REQUEST_REQUIRED = ["Cement", "Water", "Age"]
REQUEST_OPTIONAL = ["Slag", "FlyAsh", "Superplasticizer", "CoarseAggregate", "FineAggregate"]

# Label column spellings accepted on labelled uploads, in order of preference.
LABEL_SPELLINGS = ["true_strength", "strength", "Strength"]

# Model training defaults.
SEED = 42
TEST_SHARE = 0.25
CV_FOLDS = 5
FOREST_GRID = {"numTrees": [100, 200], "maxDepth": [10, 15]}
BOOSTED_GRID = {"maxIter": [100, 200], "maxDepth": [3, 5], "stepSize": [0.1, 0.2]}
RIDGE_ALPHA = 10.0
LASSO_ALPHA = 0.1
# Penalty grids for the tuned linear families; they include the stored best values.
RIDGE_ALPHAS = [0.1, 1.0, 10.0, 100.0]
LASSO_ALPHAS = [0.01, 0.1, 1.0]

# Drift flags of a stored model: relative RMSE rise in percent, absolute R2 drop.
DRIFT_RMSE_RISE_PCT = 20.0
DRIFT_R2_DROP = 0.1

"""Names and constants shared by the jobs."""

from __future__ import annotations

# Monthly climate variables carried by each climate response, in panel order.
CLIMATE_VARIABLES = ("T2M", "T2M_MAX", "PRECTOTCORR", "RH2M", "WS2M", "ALLSKY_SFC_SW_DWN")

# Property keys that may hold a unit's code, then its name, in order of preference.
CODE_KEYS = ("codarea", "CD_MUN", "id", "code")
NAME_KEYS = ("NM_MUN", "name", "nome")

# Width of a full unit code; shorter codes lost leading zeros.
CODE_WIDTH = 7

# Collection box (west, south, east, north) in lon/lat degrees.
COLLECTION_BOX = (-58.5, -9.9, -46.0, 2.7)

# Detections whose confidence equals this value exactly are discarded.
LOW_CONFIDENCE = "l"

# Columns that identify one observation; window_id and landed_at only say when it landed.
OBSERVATION_COLUMNS = (
    "latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_ti5", "frp", "daynight",
)
LANDING_COLUMNS = ("window_id", "landed_at")

# Chronological split: train before TRAIN_END, validation before TEST_START, test after.
TRAIN_END = "2023-01-01"
TEST_START = "2024-01-01"

# The 19 model features, in model order.
FEATURES = (
    "T2M", "T2M_MAX", "PRECTOTCORR", "RH2M", "WS2M", "ALLSKY_SFC_SW_DWN",
    "focos_lag1", "focos_lag2", "focos_lag3", "focos_media3m",
    "T2M_lag1", "T2M_MAX_lag1", "PRECTOTCORR_lag1", "RH2M_lag1", "WS2M_lag1",
    "ALLSKY_SFC_SW_DWN_lag1",
    "precip_acum3m", "mes", "trimestre",
)

# Risk classes from lowest to highest, with their map colours.
RISK_CLASSES = ("Low", "Moderate", "High", "Critical")
RISK_COLOURS = {"Low": "#2ecc71", "Moderate": "#fdfd96", "High": "#f39c12", "Critical": "#e74c3c"}

# ELECTRE Tri-B settings: calibrated profiles as fractions of the probability range,
# fixed profiles, indifference/preference/veto thresholds as fractions of the range,
# and the credibility cut.
PROFILE_FRACTIONS = (0.30, 0.55, 0.88)
FIXED_PROFILES = (0.25, 0.50, 0.75)
THRESHOLD_FRACTIONS = (0.10, 0.20, 0.60)
CREDIBILITY_CUT = 0.65

# Quality gate on the mean cross-validated AUC.
MIN_MEAN_AUC = 0.65

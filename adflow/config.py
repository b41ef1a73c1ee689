"""Constants that define the data model and the default job parameters."""

# Ad slots, in the order of their one-hot block in the click-model vector.
SLOTS = ("430548_1007", "430549_1007")
DEFAULT_SLOT = "430548_1007"

# One-hot orders of the two user level columns in the click-model vector;
# -1 stands for a missing level.
SPEND_LEVEL_ORDER = (-1, 2, 1, 3)
CITY_LEVEL_ORDER = (-1, 2, 3, 4, 1)

# Numeric user attributes, in vector order after slot and price.
USER_NUMERIC_FEATURES = (
    "cms_segid",
    "cms_group_id",
    "final_gender_code",
    "age_level",
    "shopping_level",
    "occupation",
)

# All eight user attributes in the order the serving store writes them.
USER_FEATURE_FIELDS = USER_NUMERIC_FEATURES + ("pvalue_level", "new_user_class_level")

# Behaviour tags that count as actions, and the default rating weights.
ACTIONS = ("pv", "fav", "cart", "buy")
RATING_WEIGHTS = (0.2, 0.4, 0.6, 1.0)
RATING_CAP = 20

# Last impression time of the training days: one day before the final
# impression timestamp, inclusive for training.
TRAIN_CUTOFF = 1494691186 - 86400

# Candidate recall: categories or brands walked per user and ads kept.
RECALL_TOP_ITEMS = 10
RECALL_BUDGET = 500

# Request handling: default and maximum number of ads per response.
DEFAULT_N = 10
MAX_N = 500

# Serving-store names.
STORE_AD_FEATURES = "ad_features"
STORE_USER_FEATURES = "user_features"
STORE_RECALL_CATE = "recall_cate"
STORE_RECALL_BRAND = "recall_brand"
STORE_RECALL_ADS = "recall_ads"
HASH_STORES = (STORE_AD_FEATURES, STORE_USER_FEATURES, STORE_RECALL_CATE, STORE_RECALL_BRAND)

# ALS defaults: rank, iterations, regularisation, checkpoint interval.
ALS_RANK = 10
ALS_MAX_ITER = 10
ALS_REG_PARAM = 0.1
ALS_CHECKPOINT_INTERVAL = 5
ALS_SEED = 42

# Item kinds and the behaviour-log column behind each.
ITEM_COLUMNS = {"category": "cate_id", "brand": "brand_id"}

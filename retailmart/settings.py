"""Business constants shared by the jobs."""

from datetime import date

# Default business date for jobs. It is fixed so that results are reproducible;
# the CLI passes the current date instead.
BUSINESS_DATE = date(2025, 1, 1)

# Lookback window for trailing extracts and for selecting the products to forecast.
LOOKBACK_DAYS = 730

# Source system codes and sentinel values.
FIRST_NON_SALE_TYPE = 90
UNREPORTABLE_GROUP_CLASS = 2
INVENTORY_TYPES = (1, 2)
FINISHED_GOODS_GROUPS = ("PA", "PRA")
ITEM_GROUP_WIDTH = 3
WALK_IN_CUSTOMER = "CONSUMIDOR"
NO_DATE = date(1900, 1, 1)

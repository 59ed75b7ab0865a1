"""The standard datasets included in a full run."""

from __future__ import annotations

from datetime import date

from retailmart.datasets.dataset import Dataset
from retailmart.datasets.inventory import INVENTORY
from retailmart.datasets.parties import SELLERS, STORES, customers_dataset
from retailmart.datasets.products import PRODUCTS
from retailmart.datasets.sales import SALES
from retailmart.datasets.targets import SELLER_TARGETS, STORE_TARGETS
from retailmart.settings import BUSINESS_DATE


def standard_datasets(today: date = BUSINESS_DATE) -> list[Dataset]:
    """Return the eight datasets that every tenant receives."""
    customers = customers_dataset(today)
    return [
        SALES,
        PRODUCTS,
        INVENTORY,
        customers,
        SELLERS,
        STORES,
        SELLER_TARGETS,
        STORE_TARGETS,
    ]

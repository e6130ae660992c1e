"""Column expressions shared by the warehouse and its reports."""

from .bands import (AGE_CATEGORIES, FLIGHT_CLASSES, FLIGHT_TYPES, age_category, code_label,
                    fare_class, fare_class_label, flight_type, flight_type_label)
from .formats import date_from_key, date_key, format_amount, in_year, year_from_key

__all__ = [
    "AGE_CATEGORIES", "FLIGHT_CLASSES", "FLIGHT_TYPES", "age_category", "code_label",
    "date_from_key", "date_key", "in_year", "year_from_key", "fare_class", "fare_class_label", "flight_type",
    "flight_type_label", "format_amount",
]

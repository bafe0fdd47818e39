"""Column -> Column functions; all of them run inside the JVM."""

from indicatorlake.functions.country import fold_country_name, fold_name

__all__ = [
    "fold_country_name",
    "fold_name",
]

"""Column expressions for cleaning free text, codes and keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse import rules


def clean_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert blank strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_code(text: Column | str) -> Column:
    """Clean and uppercase text to normalize codes and identifiers for comparison."""
    return F.upper(clean_text(text))


def is_padded(text: Column | str) -> Column:
    """Check whether text has leading or trailing spaces."""
    return F.startswith(text, F.lit(" ")) | F.endswith(text, F.lit(" "))


def standardize(
    text: Column | str, mapping: Mapping[str, str], keep_unmapped: bool = False
) -> Column:
    """Map a code to its standard value. Unmapped codes become null unless ``keep_unmapped``."""
    code_map = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    mapped = F.try_element_at(code_map, clean_code(text))
    return F.coalesce(mapped, clean_text(text)) if keep_unmapped else mapped


def fill_unknown(attribute: Column | str) -> Column:
    """Replace nulls with the Unknown placeholder."""
    return F.coalesce(attribute, F.lit(rules.UNKNOWN))


def normalize_key(key: Column | str, prefix: str, separator: str) -> Column:
    """Clean a key and strip a leading ``prefix`` and every ``separator``. Return null if empty."""
    code = F.upper(F.trim(key))
    start = F.when(F.startswith(code, F.lit(prefix)), len(prefix) + 1).otherwise(1)
    return F.nullif(F.replace(F.substr(code, start), F.lit(separator)), F.lit(""))


def split_key(key: Column | str, separator: str) -> tuple[Column, Column]:
    """Split a key into two clean codes at the first separator. Without one, the second is null."""
    before = F.substring_index(key, separator, 1)
    after = F.substr(key, F.length(before) + (len(separator) + 1))
    return clean_code(before), clean_code(after)


def normalize_customer_number(key: Column | str) -> Column:
    """Normalize a customer number to the join key shared by the CRM and the ERP."""
    return normalize_key(key, rules.ERP_NUMBER_PREFIX, rules.ERP_NUMBER_SEPARATOR)


def product_number(product_key: Column | str) -> Column:
    """Extract the part of a product key that sales lines reference."""
    return split_key(product_key, rules.PRODUCT_KEY_SEPARATOR)[1]

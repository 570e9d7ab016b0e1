"""Business rules shared by all layers: code mappings, key formats, dates and limits."""

from datetime import date

#: Date of the raw snapshot, and the default as-of date for recency and backlog.
SNAPSHOT_DATE = date(2024, 12, 31)

#: The ERP's sentinel value for an unknown birth date; earlier dates are invalid.
EARLIEST_BIRTH_DATE = date(1900, 1, 1)

#: Maximum number of malformed lines a CSV file can contain and still be loaded.
MAX_REJECTS_PER_FILE = 10

#: Labels for a missing attribute and for an attribute rolled up in a subtotal.
UNKNOWN = "Unknown"
ALL = "ALL"

#: ERP customer numbers contain a prefix and underscores that the CRM does not use.
ERP_NUMBER_PREFIX = "ERP"
ERP_NUMBER_SEPARATOR = "_"

#: Separates the category id from the product number in a product key.
PRODUCT_KEY_SEPARATOR = ":"

#: Mappings from trimmed, uppercased source codes to standardized values.
GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
PRODUCT_LINES = {"B": "Basic", "P": "Plus", "L": "Luxury"}
COUNTRIES = {"FR": "France", "FRANCE": "France", "JP": "Japan", "JAPAN": "Japan"}
YES_OR_NO = {"Y": "Yes", "YES": "Yes", "N": "No", "NO": "No"}

#: Default training cutoff date and prediction horizon for models.
MODEL_CUTOFF = date(2024, 6, 30)
HORIZON_MONTHS = 6

"""starling: a PySpark warehouse toolkit.

It stages raw text extracts, profiles them, cleans formatted numbers, builds
conformed dimensions with surrogate keys, loads facts, and validates the
result with row-count reconciliation, coverage windows, named rules and
flagged rows.  ``starling.plans`` assembles these operators into a ready-made
school-district model (enrollment, attendance, staffing and spending).
"""

__version__ = "0.1.0"

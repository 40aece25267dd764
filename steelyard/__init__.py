"""steelyard: workshop operations analytics on Spark.

Job costing, production workflow, billing, purchasing and stock, staff
rosters, access views, integrity checks and notification feeds, computed
as DataFrame jobs over whole tables and command logs for every tenant at
once.
"""

__version__ = "0.1.0"

"""pricefence: abnormal-price detection over daily listing snapshots, on Spark.

For each snapshot the library builds a normal price band per peer group
(brand, business circle) from the group's interpolated quartiles, flags the
listings outside all their bands, enriches the hits with merchant, store,
brand and decrypted contact details, and writes a low-price report and a
seeded sample for human review.  Every step is a lazy DataFrame transform, so
Catalyst plans the whole job and executors do all of the row work.
"""

from pricefence.config import ReportLabels, RuleConfig

__all__ = ["RuleConfig", "ReportLabels"]

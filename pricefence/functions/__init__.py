"""Column-level functions (JVM-side expressions, no Python UDFs)."""

from pricefence.functions.crypto import contact_key_frame, decrypt_columns, decrypt_text
from pricefence.functions.ratios import fence_ratio
from pricefence.functions.urls import listing_url

__all__ = ["listing_url", "decrypt_text", "decrypt_columns",
           "contact_key_frame", "fence_ratio"]

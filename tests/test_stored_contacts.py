"""Stage tables under the shared checkpoint folder hold contacts only as ciphertext."""

from __future__ import annotations

from glob import glob
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tables import SHARED_TABLES_KEY
from pricefence.plans.rental import RuleRun
from pricefence.sources.snapshot import Tables
from pricefence.sources.storage import checkpoint_root


def test_no_readable_contact_is_stored(spark, data_dir):
    files = f"{urlparse(checkpoint_root(spark)).path}/pricefence/stages/*/*/*.parquet"
    before = set(glob(files))
    run = RuleRun(spark, Tables.load(spark, f"{data_dir}/sf0.01"), "20250612", key=SHARED_TABLES_KEY)
    run.low_price_report().count()
    shown = run.enriched_strong_hits.select("contact_name", "contact_number").collect()
    readable = {value for row in shown for value in row if value}
    stored = {value for file in set(glob(files)) - before
              for column in pq.read_table(file).columns for value in column.to_pylist() if isinstance(value, str)}
    assert readable and stored
    assert not readable & stored

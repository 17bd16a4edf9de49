import re

import pytest

from motivemap.errors import DuplicateKeyError
from motivemap.operators import app_keys
from motivemap.operators.app_keys import require_unique_ids
from motivemap.sources.tables import create_literal_table
from tests.support import get_physical_plan


def test_unique_ids_are_shuffled_only_as_hashes(spark, monkeypatch):
    apps_df = spark.range(100).selectExpr("'app' || id AS original_id")
    plans = []

    def capture_plan(action):
        return lambda df, *args: plans.append(get_physical_plan(df)) or action(
            df, *args
        )

    for name in ("collect", "isEmpty"):
        monkeypatch.setattr(
            type(apps_df), name, capture_plan(getattr(type(apps_df), name))
        )
    assert require_unique_ids(apps_df) is apps_df
    assert re.findall(r"Exchange hashpartitioning\((\w+)", "".join(plans)) == [
        "_id_hash"
    ]


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    def make_ids_df(*ids):
        return create_literal_table(spark, zip(ids), {"original_id": "string"})

    monkeypatch.setattr(app_keys, "_HASH_OF_ID", "length(original_id)")
    assert require_unique_ids(make_ids_df("a", "b", "", None, None)).count() == 5
    with pytest.raises(DuplicateKeyError, match=re.escape("['', 'b', 'cc']")):
        require_unique_ids(make_ids_df("a", None, None, *["dd", "cc", "b", ""] * 2))

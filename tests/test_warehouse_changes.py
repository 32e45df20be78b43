"""Tests that a warehouse updated in place matches a full rebuild from the updated sources."""

from datetime import date

import pytest
from tallyhouse.merges.erasure import erase_customers
from tallyhouse.storage.tables import Lake
from tests.support.tables import create_df


def test_erasure_rejects_lake_with_personal_data_in_change_logs(spark, tmp_path):
    (tmp_path / "merged/customers").mkdir(parents=True)
    with pytest.raises(ValueError, match="merged/customers"):
        erase_customers(
            Lake(spark, tmp_path), create_df(spark, [], customer_id="string")
        )

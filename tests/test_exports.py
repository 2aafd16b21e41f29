import pyarrow.parquet as pq
import pytest

from cardmill.jobs.exports import phones_sorted_export, pseudonymized_accounts
from tests.odd_rows import TAX_IDS
from tests.support import list_data_files


@pytest.mark.usefixtures("as_if_large")
def test_phone_export_is_globally_sorted_in_filename_order(spark, odd_source, tmp_path):
    export_df = phones_sorted_export(spark, odd_source, str(tmp_path))
    files = list_data_files(tmp_path)
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["row_position"].to_pylist()
    ]
    assert len(files) > 4
    assert positions == list(range(export_df.count()))


def test_pseudonymized_export_contains_no_raw_tax_ids(spark, odd_source, tmp_path):
    pseudonymized_accounts(spark, odd_source, str(tmp_path))
    values = {
        value
        for file in list_data_files(tmp_path)
        for row in pq.read_table(file).to_pylist()
        for value in row.values()
    }
    assert values and not values & set(TAX_IDS)

"""CSV files carry every value both ways, and a wrong file fails the import."""

from __future__ import annotations

import os

import pytest

from tests.duck import assert_same_bag, spark_rows
from tiffin.schema import TYPED_TABLES
from tiffin.sources.catalog import TableStore
from tiffin.sources.csvfiles import csv_path, import_csv_tables, read_csv_table, write_csv_table

# Made-up texts that CSV readers often damage.
ODD_TEXTS = [None, "", " ", "  padded  ", '"', '""', 'say "hi"', "a,b", "\\", "\\N", "\\n", 'tail\\"', "two\nlines", "mac\rbreak", "dos\r\nbreak", "\n", "\t", "NULL", "null", "#note", "देसी ढाबा", "日本語", "'", '","', "\\,", "NaN", "-"]


def write_lines(folder, name, text):
    path = csv_path(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_every_text_comes_back(spark, scratch_dir):
    rows = [(i, a, b, None if i % 3 else a) for i, (a, b) in enumerate((a, b) for a in ODD_TEXTS for b in ODD_TEXTS)]
    df = spark.createDataFrame(rows + rows[:5], TYPED_TABLES["restaurants"])
    path = csv_path(scratch_dir, "restaurants")
    write_csv_table(df, path, "restaurants")
    assert sorted(map(repr, read_csv_table(spark, path, "restaurants").collect())) == sorted(map(repr, df.collect()))


def test_plain_files_are_read_as_databases_write_them(spark, scratch_dir):
    path = write_lines(scratch_dir, "riders", 'rider_id,rider_name,sign_up\n1,"Ann ""Speedy""\nLee",2024-02-29\n2,"",\n3,,2024-01-01\n')
    rows = [(r.rider_id, r.rider_name, str(r.sign_up)) for r in read_csv_table(spark, path, "riders").collect()]
    assert rows == [(1, 'Ann "Speedy"\nLee', "2024-02-29"), (2, "", "None"), (3, None, "2024-01-01")]


@pytest.mark.parametrize(
    "text",
    [
        "restaurant_id,city,restaurant_name,opening_hours\n1,Pune,Dosa Hut,24 hours\n",
        "restaurant_id,restaurant_name,city\n1,Dosa Hut,Pune\n",
        "restaurant_id,restaurant_name,city,opening_hours,rating\n1,Dosa Hut,Pune,24 hours,5\n",
        "restaurant_id,restaurant_name,city,opening_hours\nR1,Dosa Hut,Pune,24 hours\n",
        "restaurant_id,restaurant_name,city,opening_hours\n1,Dosa Hut\n",
    ],
    ids=["swapped columns", "missing column", "extra column", "text for a number", "short row"],
)
def test_wrong_file_fails(spark, scratch_dir, text):
    with pytest.raises(Exception):
        read_csv_table(spark, write_lines(scratch_dir, "restaurants", text), "restaurants").collect()


def test_wrong_time_or_date_fails(spark, scratch_dir):
    header = ",".join(TYPED_TABLES["food_orders"].names)
    for i, (date, time) in enumerate([("2024-02-30", "10:00:00"), ("01/02/2024", "10:00:00"), ("2024-02-03", "25:00:00"), ("2024-02-03", "1000")]):
        path = write_lines(f"{scratch_dir}/{i}", "food_orders", f"{header}\n1,2,3,Dosa,{date},{time},Completed,10.5\n")
        with pytest.raises(Exception):
            read_csv_table(spark, path, "food_orders").collect()


def test_import_keeps_all_tables_and_a_bad_file_changes_none(spark, odd, scratch_dir):
    sources = {name: spark.read.parquet(os.path.join(odd, f"{name}.parquet")) for name in TYPED_TABLES}
    for name, df in sources.items():
        write_csv_table(df, csv_path(scratch_dir, name), name)
    store = TableStore(spark, "csv_import_test", f"{scratch_dir}/store")
    for _ in range(2):
        stored = import_csv_tables(spark, scratch_dir, store)
        for name, df in sources.items():
            assert [f.dataType for f in stored[name].schema] == [f.dataType for f in TYPED_TABLES[name]]
            assert_same_bag(spark_rows(store.read(name))[1], spark_rows(df)[1])
    write_lines(scratch_dir, "deliveries", "delivery_id,order_id\n1,2\n")
    with pytest.raises(Exception):
        import_csv_tables(spark, scratch_dir, store)
    assert store.read("customers").count() == sources["customers"].count()

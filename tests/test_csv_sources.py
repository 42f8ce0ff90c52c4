from pyspark.sql import types as T

from trialcart import jobs
from trialcart.session import result_dir
from trialcart.sources.loading import CSV_SOURCES, import_csv_sources
from trialcart.sources.schemas import SCHEMAS
from trialcart.sources.tables import import_csv, write_csv

SCHEMA = T.StructType().add("id", "long").add("name", "string").add("price", "double")
# Made-up texts that CSV readers often get wrong.
TEXTS = [None, "", " ", "  a b ", 'q"uo"te', '"', '""', "a,b", "back\\slash", "\\", '\\"', "l1\nl2", "l1\r\nl2", "cr\rx", "é漢😀", "NULL", "null",
         "#hash", "\n", ",", '"\n,"', "\\N", "long " * 5000]


def test_every_value_survives_a_round_trip(spark, tmp_path):
    rows = [(i if i % 5 else None, t, i / 3 if i % 4 else None) for i, t in enumerate(TEXTS)] * 2
    write_csv(spark.createDataFrame([*rows, (7, "nan", float("nan"))], SCHEMA), f"{tmp_path}/files")
    loaded, rejected = import_csv(spark, f"{tmp_path}/files", SCHEMA, f"{tmp_path}/table")
    assert loaded.schema == SCHEMA
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted([*rows, (7, "nan", None)], key=repr)
    assert rejected.count() == 0


def test_records_that_do_not_fit_are_set_aside_whole(spark, tmp_path):
    bad = ['x1,"two\nlines",2.5', "3,short", "4,long,1.0,more", "5,text,cheap"]
    (tmp_path / "one.csv").write_text("id,name,price\n1,fits,1.5\n" + "\n".join(bad) + '\n2,"",\n')
    loaded, rejected = import_csv(spark, f"{tmp_path}/one.csv", SCHEMA, f"{tmp_path}/table")
    assert sorted(map(tuple, loaded.collect())) == [(1, "fits", 1.5), (2, "", None)]
    assert sorted(r["record"].strip() for r in rejected.collect()) == sorted(bad)


def test_results_of_two_folders_stay_apart(spark, smoke_dir, odd_dir):
    first = jobs.category_facts(spark, smoke_dir)
    rows = first.count()
    assert jobs.category_facts(spark, odd_dir).count() > 0
    assert first.count() == rows
    assert result_dir(spark, smoke_dir) == result_dir(spark, smoke_dir + "/") != result_dir(spark, odd_dir)


def test_tasks_share_a_large_file_of_basket_lines(spark, tmp_path):
    for name in CSV_SOURCES:
        rows = spark.range(2000 if name == "transaction_data" else 3).coalesce(1)
        write_csv(rows.select(*(rows["id"].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields)), f"{tmp_path}/in/{name}.csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        report = import_csv_sources(spark, f"{tmp_path}/in", f"{tmp_path}/out").where("table_name = 'transaction_data'").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r["rows"], r["non_null"], r["distinct_values"]) for r in report} == {(2000, 2000, 2000)}
    assert len(list((tmp_path / "out" / "transaction_data").rglob("*.parquet"))) > 3

"""Tagged CSV files: a write followed by a read gives back every value."""

from pathlib import Path
import tempfile

from seqmark.sources.tagged_files import read_tagged_files, write_tagged_files


def test_round_trip_keeps_every_value(spark):
    # made-up node texts chosen to stress CSV quoting
    rows = [
        ("train", 1, 0, "/html/body/p[1]", 'He said "stop", then left', "s_st"),
        ("train", 1, 1, "/html/body/p[2]", "line one\nline two\r\nthree", "b_n"),
        ("train", 1, 2, "/html/body/p[3]", "", "e_n"),
        ("train", 1, 3, "/html/body/p[4]", "  padded\ttabs  ", "o"),
        ("val", 2, 0, "/html/body/div/p", "Ünïcødé — “quotes” 𝔘", "s_t"),
        ("val", 2, 1, "/html/body/div/p", ",,,;;\"\"", "o"),
        ("test", 3, 0, "/html/body/p", "null", "o"),
        ("test", 3, 1, "/html/body/p", "NA", "o"),
    ]
    schema = ("split string, contract_id bigint, node_order int, xpath string, text string, "
              "tagged_sequence string")
    df = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tagged"
    write_tagged_files(df.repartition(8), root)
    assert all(len(list(folder.glob("*.csv"))) == 1 for folder in Path(root).glob("*/*"))
    back = read_tagged_files(spark, root)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)

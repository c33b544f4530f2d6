"""Import and export of delimited text files exchanged with other tools."""

from random import Random

import pytest

from ratecraft.plans import ingest, split_files
from ratecraft.sources import uploads
from tests.comparison import assert_rows

FILM_SCHEMA = "seq bigint, user_id bigint, item_id bigint, rating int, unix_time bigint"


def read_tsv_rows(directory):
    contents = (path.read_text() for path in sorted(directory.glob("part-*")))
    return [
        tuple(map(int, line.split("\t")))
        for text in contents
        for line in text.splitlines()
    ]


def write_ratings_with_notes(path, notes, header="user_id,item_id,rating,note"):
    """A thousand ratings, some with deliberately awkward notes that are made up for the tests."""
    lines = (f"{n},1,4,{notes.get(n, 'fine')}" for n in range(1000))
    path.write_text("\n".join([header, *lines]))
    return str(path)


def session_with_split_size(spark, n_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    return session


def test_import_loads_or_quarantines_every_record(spark, tmp_path):
    # Synthetic records, deliberately malformed.
    catalog_path = tmp_path / "items.csv"
    ratings_path = tmp_path / "ratings.csv"
    catalog_path.write_text(
        "seq,item_id,category,destination,price,duration,description\n"
        '9,1,a,b,1,2,old\n8,2,a,b,,2,\n\n7,1,a,,3,4,"two\nlines"\n6,3,a,b,dear,2,5" screen\n'
    )
    ratings_path.write_text(
        'user_id,activity_id,rating,note\n1,1,5,5" tv\n1,2,9,"a\n1,2,3,"\n2,1\n'
    )
    store = ingest.import_files(
        spark, str(catalog_path), str(ratings_path), str(tmp_path / "shop")
    )
    valid_df = store.read("catalog").select("seq", "destination", "description")
    assert_rows(valid_df, "seq destination description", [(3, None, "two\nlines")])
    assert_rows(store.read("ratings")["seq", "rating"], "seq rating", [(1, 5.0)])
    reasons = {
        "catalog": [(1, "superseded"), (2, "no_price"), (4, "bad_price")],
        "ratings": [(2, "out_of_range"), (3, "field_count")],
    }
    for name, expected in reasons.items():
        assert_rows(
            store.read(f"{name}_quarantine")["seq", "reason"], "seq reason", expected
        )


@pytest.mark.usefixtures("as_if_large")
def test_fold_files_are_globally_sorted_and_overwritten(frame, tmp_path):
    rows = [(seq, seq * 7 % 23, seq * 11 % 120, 1 + seq % 5, seq) for seq in range(200)]
    split_files.write_folds(frame(FILM_SCHEMA, rows[:50]), str(tmp_path), n_folds=6)
    split_files.write_folds(frame(FILM_SCHEMA, rows), str(tmp_path))
    assert len(list(tmp_path.glob("fold=*/split=*"))) == 10
    for fold in range(5):
        for split in ("base", "test"):
            split_dir = tmp_path / f"fold={fold + 1}" / f"split={split}"
            expected = [
                row[1:] for row in rows if (row[0] // 40 == fold) == (split == "test")
            ]
            assert len(list(split_dir.glob("part-*"))) > 1
            assert read_tsv_rows(split_dir) == sorted(expected)


def test_malformed_records_report_rejection_reason(frame):
    # Synthetic CSV text, deliberately malformed.
    text = 'user_id,rating\n1,2\n1\nx,2\n1,x\n"1"x,2\n1,"2'
    records = uploads.parse_rating_files(
        frame("file_id bigint, file_text string", [(1, text)])
    )
    reasons = [
        None,
        "field_count",
        "bad_user_id",
        "bad_rating",
        "broken_quoting",
        "broken_quoting",
    ]
    assert_rows(
        records.select("record_no", "reason"), "record_no reason", enumerate(reasons, 1)
    )

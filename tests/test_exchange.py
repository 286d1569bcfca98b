"""CSV export and import. The damaged records here are made up for the tests."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clipshelf import Workspace, jobs
from clipshelf.jobs import exchange
from clipshelf.schemas import VIDEOS
from clipshelf.sources.csv_files import read_csv, write_csv
from tests.helpers import make_df, collect_tuples, write_inputs
from tests.rows import clip, product, make_video

SPECIAL_TOKENS = [*',"\\\r\n\t #\x00\ufeff\u2028😀', "\r\n", '""', "NA", "null"]


@given(
    st.lists(
        st.lists(st.sampled_from(SPECIAL_TOKENS)).map("".join) | st.text(), min_size=40
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("csv") / "videos")
    texts = [
        *texts,
        *SPECIAL_TOKENS,
        *(first + second for first in SPECIAL_TOKENS for second in SPECIAL_TOKENS),
    ]
    videos = [
        (2**62 + index, "ann", text, text[::-1], None, None)
        for index, text in enumerate(texts)
    ]
    write_csv(make_df(spark, "videos", videos), VIDEOS, export_dir)
    columns = (
        "video_row",
        "account",
        "video_url",
        "search_phrase",
        "link",
        "is_uploaded",
        "malformed",
    )
    expected = [(*(value or None for value in row), None) for row in videos]
    assert collect_tuples(read_csv(spark, VIDEOS, export_dir), *columns) == expected


def test_missing_directory_reads_as_empty_table(spark, tmp_path):
    assert read_csv(spark, VIDEOS, str(tmp_path / "nowhere")).isEmpty()


def test_csv_round_trip_preserves_special_account_names(report):
    accounts = ["", "__HIVE_DEFAULT_PARTITION__", "語" * 28]
    products = [product(row, account=account) for row, account in enumerate(accounts)]
    assert report(
        jobs.catalog_csv_round_trip, "product_row account", products=products
    ) == list(enumerate(accounts))


def test_export_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    inputs = write_inputs(tmp_path, products=[product(1), product(2)])
    monkeypatch.setattr(
        exchange, "write_csv", lambda df, *args: write_csv(df.limit(1), *args)
    )
    with pytest.raises(RuntimeError, match="wrote 2 products .* read back 1"):
        jobs.catalog_csv_round_trip(spark, inputs)


def test_import_applies_edits_and_quarantines_invalid_records(spark, tmp_path, store):
    inputs = write_inputs(
        tmp_path, products=[product(1), product(2), product(3)], videos=[make_video(1)]
    )
    export_dir = tmp_path / "export"
    jobs.catalog_csv_round_trip(spark, inputs, store, folder=str(export_dir))
    (file,) = export_dir.glob("products/folder=ann/*.csv")
    header, first, second, third = file.read_text().splitlines()
    lines = [
        header,
        first.replace("Acme Store", "Edited"),
        second.replace("25.0", "cheap"),
        "9" + third,
        "4,short",
    ]
    file.write_bytes("\r\n".join(lines).encode())

    products_df = jobs.import_csv(spark, inputs, store, folder=str(export_dir))
    workspace = Workspace(spark, inputs, store)
    assert collect_tuples(products_df, "product_row", "shop_name") == [
        (1, "Edited"),
        (2, "Acme Store"),
        (3, "Acme Store"),
    ]
    assert [
        text.split(",")[0]
        for (text,) in collect_tuples(workspace.read("malformed_products"), "malformed")
    ] == ["2", "4"]
    assert collect_tuples(workspace.read("unknown_products"), "product_row") == [(93,)]
    assert collect_tuples(workspace.read("videos"), "video_url") == [(clip(1),)]


def test_bootstraps_store_from_per_account_csv_files(spark, tmp_path, store):
    Path(tmp_path, "products_ann.b%2Fc.csv").write_text(
        f'link,note,shop_name,stock,shop_id\nz-first,,"A, ""B""\nC",5.0,{2**62 + 1}.0\n'
        "wrong-type,,S,many,1\ntoo,short\ntoo,long,S,1,1,1,1,1\na-second,,NA,,\n"
    )
    Path(tmp_path, "products_bob.csv").write_bytes(
        b"is_uploaded,stock,link\r\nFalse,5,only\r\n"
    )
    Path(tmp_path, "products_cat.csv").write_text("link,stock\n")
    Path(tmp_path, "videos_ann.csv").touch()
    Path(tmp_path, "videos_bob.csv").write_text(f"clip,is_uploaded\n{clip(1)},True\n")

    workspace = Workspace(spark, str(tmp_path), store)
    columns = (
        "account",
        "list_name",
        "record_no",
        "link",
        "shop_name",
        "stock",
        "shop_id",
        "is_uploaded",
        "video_url",
    )
    for expected_import_counts in ([0, 2, 1, 1, 0], [0, 0, 0, 0, 0]):
        imported_df = jobs.adopt_account_files(
            spark, str(tmp_path), store, names="escaped", renames="clip=video_url"
        )
        assert collect_tuples(imported_df, *columns) == [
            (
                "ann.b/c",
                "products",
                1,
                "z-first",
                'A, "B"\nC',
                5,
                2**62 + 1,
                None,
                None,
            ),
            ("ann.b/c", "products", 2, "a-second", "NA", None, None, None, None),
            ("bob", "products", 1, "only", None, 5, None, False, None),
            ("bob", "videos", 1, None, None, None, None, True, clip(1)),
        ]
        counts = collect_tuples(
            workspace.read("adopted_files"),
            "account",
            "list_name",
            "records",
            "malformed",
            "adopted",
        )
        assert [row[2:] for row in counts] == list(
            zip([0, 5, 1, 1, 0], [0, 3, 0, 0, 0], expected_import_counts)
        )
    malformed = collect_tuples(workspace.read("malformed_products"), "malformed")
    assert malformed == [
        ("too,long,S,1,1,1,1,1",),
        ("too,short",),
        ("wrong-type,,S,many,1",),
    ]


def test_directory_without_account_files_imports_nothing(spark, tmp_path):
    assert jobs.adopt_account_files(spark, str(tmp_path)).isEmpty()

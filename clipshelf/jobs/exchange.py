"""CSV export and import of each account's product catalog and video list."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from clipshelf.operators.concurrency import run_concurrently
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import cached, written
from clipshelf.operators.ordered import number_rows_by_id
from clipshelf.operators.skew import salted_lookup
from clipshelf.schemas import PRODUCT_DETAIL_COLUMNS, PRODUCTS, VIDEOS, Table
from clipshelf.sources import files
from clipshelf.sources.account_files import (
    NameEncoding,
    add_aliases,
    read_account_files,
    read_aliases,
    with_account,
    with_file_name,
    write_account_files,
)
from clipshelf.sources.csv_files import read_csv, write_csv
from clipshelf.sources.csv_records import CsvFiles, read_records
from clipshelf.sources.workspace import Workspace

_PLAIN_FILENAME_TEMPLATE = "{list}_{account}.csv"


def _quarantine_malformed(
    data: Workspace, table: Table, records_df: DataFrame
) -> DataFrame:
    """Write malformed records to ``malformed_<table>`` and return the records that match the schema."""
    with cached(records_df):
        data.save(
            f"malformed_{table.name}",
            records_df.filter("malformed is not null").select("account", "malformed"),
        )
        return written(records_df.filter("malformed is null").drop("malformed"))


def _export_and_verify(data: Workspace, table: Table, folder: str) -> DataFrame:
    source_df = data.read(table.name)
    write_csv(source_df, table, f"{folder}/{table.name}")
    read_back_df = _quarantine_malformed(
        data, table, read_csv(data.spark, table, f"{folder}/{table.name}")
    )
    exported_count = source_df.count()
    imported_count = read_back_df.count()
    if exported_count != imported_count:
        raise RuntimeError(
            f"wrote {exported_count} {table.name} to {folder}, but read back {imported_count}"
        )
    return read_back_df


def catalog_csv_round_trip(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export products and videos as CSV, verify the row counts, and return the products as read back.

    Files are written to ``<folder>/<table>/folder=<account>/``. The folder must be new, and defaults to the next
    ``csv/export=<number>`` in the store.
    """
    data = Workspace(spark, inputs, store)
    folder = folder or files.next_numbered_path(spark, f"{data.store}/csv/export=")
    products_df, _ = run_concurrently(
        spark,
        *(
            partial(_export_and_verify, data, table, folder)
            for table in (PRODUCTS, VIDEOS)
        ),
    )
    return products_df.select(
        "product_row", "account", "link", *PRODUCT_DETAIL_COLUMNS, "is_uploaded"
    )


def import_csv(
    spark: SparkSession, inputs: str, store: str | None = None, *, folder: str
) -> DataFrame:
    """Import a CSV export that may have been edited, and return the catalogs.

    Each valid record updates the stored row with the same ID and account. Malformed records are quarantined and
    rows missing from the export are left unchanged, so a corrupt or partial export causes no data loss.
    """
    data = Workspace(spark, inputs, store)
    for table in (PRODUCTS, VIDEOS):
        join_keys = [*table.key, "account"]
        target_table = data.table(table)
        updates_df = _quarantine_malformed(
            data, table, read_csv(spark, table, f"{folder}/{table.name}")
        )
        if not updates_df.groupBy(*join_keys).count().filter("count > 1").isEmpty():
            raise ValueError(f"{folder}/{table.name} holds a {table.key[0]} twice")
        unexported_df = target_table.read().drop(
            *(name for name in updates_df.columns if name not in join_keys)
        )
        data.save(
            f"unknown_{table.name}", updates_df.join(unexported_df, join_keys, "anti")
        )
        target_table.upsert(updates_df.join(unexported_df, join_keys))
    return data.read("products")


def _import_new_accounts(
    data: Workspace, table: Table, csv_files: CsvFiles
) -> DataFrame:
    """Append the valid records of accounts not yet in the table, and return record counts per file."""
    target_table = data.table(table)
    files_df = written(
        flag_matches(csv_files.files, target_table.read(), ["account"], "is_known")
    )
    records_df = written(csv_files.records)
    new_files_df = files_df.filter("not is_known").select("file")
    new_records_df = salted_lookup(
        records_df.filter("malformed is null"),
        new_files_df,
        ["file"],
        ["record_no"],
        "semi",
    )
    malformed_df = records_df.filter("malformed is not null").select(
        "account", "malformed"
    )
    run_concurrently(
        data.spark,
        lambda: data.save(f"malformed_{table.name}", malformed_df),
        lambda: target_table.append(new_records_df, "file", "record_no"),
    )
    counts_df = records_df.groupBy("file").agg(
        count("*").alias("records"), count("malformed").alias("malformed")
    )
    return (
        files_df.join(counts_df, "file", "left")
        .fillna(0, ["records", "malformed"])
        .selectExpr(
            f"'{table.name}' as list_name",
            "account",
            "file",
            "records",
            "if(is_known, 0, records - malformed) as adopted",
            "malformed",
        )
    )


def adopt_account_files(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    layout: str = _PLAIN_FILENAME_TEMPLATE,
    names: NameEncoding = "raw",
    renames: str = "",
) -> DataFrame:
    """Import existing per-account CSV files from ``inputs``, and return the stored products and videos.

    ``layout`` is the path template within that folder, where ``{list}`` is products or videos. ``names`` sets whether
    account names in paths are ``raw`` or ``escaped`` (percent-encoded). ``renames`` maps headers to column names, e.g.
    ``phrase=search_phrase,clip=video_url``. Large files are split across tasks; row order is preserved and numbered by
    ``record_no``. Accounts already in a table are skipped, so files are never imported twice. Malformed records are
    quarantined, and record counts for every file, including empty ones, are written to ``adopted_files``.
    """
    data = Workspace(spark, inputs, store)
    header_map = dict(pair.split("=") for pair in renames.split(",") if pair)
    aliases = read_aliases(spark, inputs)

    def import_table(table: Table) -> DataFrame:
        pattern = f"{inputs}/{layout.replace('{list}', table.name)}"
        return _import_new_accounts(
            data,
            table,
            read_account_files(spark, table, pattern, aliases, header_map, names),
        )

    count_dfs = run_concurrently(
        spark, *(partial(import_table, table) for table in (PRODUCTS, VIDEOS))
    )
    table_dfs = []
    for table in (PRODUCTS, VIDEOS):
        numbered_df = number_rows_by_id(
            data.read(table.name), ["account"], table.key[0], "record_no"
        )
        table_dfs.append(numbered_df.withColumn("list_name", lit(table.name)))
    data.save("adopted_files", count_dfs[0].union(count_dfs[1]))

    shared_columns = [
        "list_name",
        "account",
        "record_no",
        "link",
        "search_phrase",
        "is_uploaded",
    ]
    detail_columns = [
        name for name in PRODUCT_DETAIL_COLUMNS if name not in shared_columns
    ]
    return (
        table_dfs[0]
        .unionByName(table_dfs[1], allowMissingColumns=True)
        .select(*shared_columns, "video_url", *detail_columns)
    )


def _export_plain(
    data: Workspace, table: Table, rows: DataFrame, named: DataFrame, folder: str
) -> DataFrame:
    """Write a table as one CSV file per account, and return the records read back from those files."""
    layout = _PLAIN_FILENAME_TEMPLATE.replace("{list}", table.name)
    write_account_files(rows, table, named, folder, layout)
    files_df, records_df = read_records(
        data.spark, f"{folder}/{layout.replace('{account}', '*')}"
    )
    account_files_df = with_account(
        files_df.select("file"), f"/{layout}", named.select("name", "account")
    )
    exported_files_df = written(
        lookup(account_files_df, named.select("account", "rows"), ["account"], "inner")
    )
    if missing_count := named.count() - exported_files_df.count():
        raise RuntimeError(
            f"{missing_count} of the {table.name} files just written to {folder} cannot be found"
        )
    return salted_lookup(
        records_df, exported_files_df, ["file"], ["record_no"], "inner"
    ).withColumn("list_name", lit(table.name))


def export_account_files(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export one plain CSV file per account and table, in stored order, and return the records as read back.

    Writes ``products_<account>.csv`` and ``videos_<account>.csv`` to ``folder`` (default: ``account_files`` in the
    store), where ``adopt_account_files`` can reimport them. ``line_no`` counts from the header and matches
    ``uploaded_line_report``. Identical rows produce byte-identical files. Files are replaced atomically, so an
    interruption leaves either the old or the new version; files of accounts with no rows are left unchanged.
    Record counts per file, excluding the header, are written to ``exported_files``. The folder must be mounted on
    all executors or be on S3, GCS or HDFS.
    """
    data = Workspace(spark, inputs, store)
    folder = folder or f"{data.store}/account_files"
    export_tasks = []
    for table in (PRODUCTS, VIDEOS):
        source_df = data.read(table.name)
        file_names_df = written(
            with_file_name(source_df.groupBy("account").agg(count("*").alias("rows")))
        )
        add_aliases(file_names_df, folder)
        export_tasks.append(
            partial(_export_plain, data, table, source_df, file_names_df, folder)
        )
    records_df = DataFrame.union(*run_concurrently(spark, *export_tasks))

    counts_df = records_df.groupBy("list_name", "account", "file", "rows").agg(
        expr("count(*) - 1 as records")
    )
    if (
        mismatch := data.save("exported_files", counts_df)
        .read()
        .filter("records != rows")
        .first()
    ):
        raise RuntimeError(
            f"wrote {mismatch.rows} records to {mismatch.file}, but read back {mismatch.records}"
        )
    return records_df.selectExpr(
        "list_name", "account", "record_no as line_no", "text as record"
    )

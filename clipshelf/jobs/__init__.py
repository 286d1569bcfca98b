"""Batch job entry points that read an input folder and write to a store.

Each job takes a session, the input folder and the store, and returns its main result. Without a store,
it does a dry run in a temporary folder. A job interrupted at any point is safe to rerun.
"""

from clipshelf.jobs.collect import (
    collect_end_to_end,
    collect_products,
    collect_run_report,
    collect_videos,
)
from clipshelf.jobs.exchange import (
    adopt_account_files,
    catalog_csv_round_trip,
    export_account_files,
    import_csv,
)
from clipshelf.jobs.incremental import collect_in_steps, collect_new_runs
from clipshelf.jobs.ingest import ingest_offer_pages, offer_history, rejection_reasons
from clipshelf.jobs.maintain import (
    attach_related_links,
    catalog_rebuild,
    catalog_refresh,
    catalog_validation,
    compact_table,
    compact_video_list,
    reset_uploaded,
)
from clipshelf.jobs.publish import (
    favorite_call_plan,
    manual_favorite_calls,
    manual_publish_plan,
    media_fetch_plan,
    media_folder_audit,
    publish_plan,
    publish_settle,
)

__all__ = [
    "adopt_account_files",
    "attach_related_links",
    "catalog_csv_round_trip",
    "catalog_rebuild",
    "catalog_refresh",
    "catalog_validation",
    "collect_end_to_end",
    "collect_in_steps",
    "collect_new_runs",
    "collect_products",
    "collect_run_report",
    "collect_videos",
    "compact_table",
    "compact_video_list",
    "export_account_files",
    "favorite_call_plan",
    "import_csv",
    "ingest_offer_pages",
    "manual_favorite_calls",
    "manual_publish_plan",
    "media_fetch_plan",
    "media_folder_audit",
    "offer_history",
    "publish_plan",
    "publish_settle",
    "rejection_reasons",
    "reset_uploaded",
]

"""The search table of film titles and descriptions, which the database maintains with triggers."""

from pyspark.sql import DataFrame

from rowcask.operators.changes import apply_changes
from rowcask.storage.stored_table import StoredTable

COLUMNS = ("film_id", "title", "description")

# Like the update trigger, this compares with <>, so changes to or from null are not detected.
_TRIGGER_CONDITION = " OR ".join(
    ["op <> 'update'", *(f"old_{name} <> new_{name}" for name in COLUMNS)]
)


def create_copy(search_table: StoredTable, films: DataFrame) -> None:
    """Initialize the search table from the current films."""
    search_table.replace(films.select(*COLUMNS))


def sync_copy(search_table: StoredTable, changes: DataFrame) -> DataFrame:
    """Merge film changes into the search table and return its rows. The merge is idempotent."""
    merged = apply_changes(
        search_table.read(), changes.where(_TRIGGER_CONDITION), "film_id"
    )
    return search_table.replace(merged.select(*COLUMNS))

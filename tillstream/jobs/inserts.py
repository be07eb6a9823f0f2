"""Apply a batch of independent writes to an event table, accepting or rejecting each one atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.dedup import exclude_existing_keys
from tillstream.operators.validation import check_constraints
from tillstream.sources.event_table import EventTable
from tillstream.workspace import materialize


def insert_valid_writes(
    table: EventTable, df: DataFrame, write_id_col: str
) -> DataFrame:
    """Insert each write, identified by ``write_id_col``, whose rows all satisfy the table constraints.

    Returns the ``check_constraints`` result for every write. All writes are validated before any is inserted.
    """
    check_results = materialize(check_constraints(df, per=[write_id_col]))
    table.append(
        exclude_existing_keys(
            df, filter_rejected_writes(check_results).select(write_id_col)
        )
    )
    return check_results


def filter_rejected_writes(check_results: DataFrame) -> DataFrame:
    """Return the constraint check results for rejected writes."""
    return check_results.filter(F.col("broken_columns") != "")


def run_statements(table: EventTable, statements: DataFrame) -> DataFrame:
    """Run manual inserts, which bypass validation rules, and return the constraint check result per ``statement_id``.

    ``event_timestamp`` is set to ``issued_at``. ``inserted_at`` also defaults to ``issued_at``, unless
    ``sets_inserted_at`` indicates that the statement supplies an explicit value, which may be null.
    """
    issued_at = F.col("issued_at")
    inserted_at = F.when(F.col("sets_inserted_at"), F.col("inserted_at")).otherwise(
        issued_at
    )
    events = statements.withColumns(
        {"event_timestamp": issued_at, "inserted_at": inserted_at}
    )
    return insert_valid_writes(table, events, "statement_id")

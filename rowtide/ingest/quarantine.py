"""Write failed messages to the dead-letter queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.ingest.envelope import IS_FAILED
from rowtide.operators.latest import newest
from rowtide.schema import POSITION_KEY
from rowtide.sinks.loads import new_load_id
from rowtide.sinks.logs import DEAD_LETTERS

# Decoded columns required by `quarantine_failed_messages`. Only failed messages keep their payload.
DEAD_LETTER_INPUTS = (
    *POSITION_KEY,
    "outcome",
    "reason",
    "arrived_at",
    f"if({IS_FAILED}, message_key, NULL) AS message_key",
    f"if({IS_FAILED}, message_value, NULL) AS message_value",
    """CASE reason
        WHEN 'bad_json' THEN if(
            header IS NULL, 'The envelope is not a JSON object', 'The commit time is out of range')
        WHEN 'no_key' THEN coalesce('The image lacks ' || key_column, 'No table ' || source_table)
        WHEN 'null_key' THEN key_column || ' is null'
        WHEN 'bad_value' THEN 'Unfit value in ' || array_join(sort_array(unfit_fields), ', ')
    END AS error_detail""",
)


def quarantine_failed_messages(
    decoded: DataFrame, warehouse_dir: str, load_id: str | None = None
) -> None:
    """Deduplicate failed messages and append them unchanged, skipping existing dead letters."""
    columns = [name for name in DEAD_LETTERS.columns if name != "deliveries"]
    dead_letters = newest(
        decoded.where(IS_FAILED), POSITION_KEY, [], columns, deliveries=F.count("*")
    )
    existing_dead_letters = DEAD_LETTERS.read(decoded.sparkSession, warehouse_dir)
    new_dead_letters = dead_letters.join(
        existing_dead_letters, list(POSITION_KEY), "left_anti"
    )
    DEAD_LETTERS.append(
        new_dead_letters, warehouse_dir, load_id or new_load_id("quarantine")
    )

"""DuckDB batch queries that define the expected output of the streaming jobs in ``deliveries``."""

from wagepanel.plans.common_sql import (
    RESPONSE_COLUMNS,
    DELIVERY_CTES,
    ELIGIBILITY_CTES,
    KEY,
    LINEAGE,
    build_query,
)

PREPARED_DELIVERIES = build_query(
    DELIVERY_CTES,
    """
    loaded AS (FROM delivered)""",
    ELIGIBILITY_CTES,
    f"""
    SELECT file_id, line_no, {KEY}, {RESPONSE_COLUMNS}, antiguedad, {LINEAGE} FROM earners""",
)

LATEST_RECORDS = build_query(
    DELIVERY_CTES,
    f"""
    SELECT {KEY}, {RESPONSE_COLUMNS}, file_id, line_no, make_timestamp(epoch_us(recibido)) AS recibido
    FROM latest""",
)

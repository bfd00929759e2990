"""DuckDB SQL reference query that computes the expected restore report from the source tables."""

from issuemill.sources.schemas import SCHEMAS, column_types

RESTORE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal,
           count(*) AS row_count, count(*) - count("{column}") AS null_count,
           {f'coalesce(sum(length("{column}")), 0)' if data_type == "string" else "NULL"}::BIGINT
               AS text_length
    FROM {table}
    """
    for table in SCHEMAS
    for ordinal, (column, data_type) in enumerate(column_types(table).items(), start=1)
)

"""Table definitions for the indicator store."""

from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.store import StoreTable

SOURCES = StoreTable(
    "stored_sources", SCHEMAS["stored_sources"], key=("source_code",), numbered=True
)

INDICATORS = StoreTable(
    "stored_indicators",
    """id bigint, source_id bigint, source_code string, country_name string, country_code string,
    indicator_code string, indicator_label string, respondent_type string, value_pct decimal(5,2),
    global_avg_pct decimal(5,2), deviation_pp decimal(5,2), page_number int, extraction_note string,
    loaded_at timestamp""",
    key=("source_code",),
    numbered=True,
    many_per_key=True,
)

GLOBALS = StoreTable(
    "stored_globals",
    """id bigint, source_id bigint, theme string, indicator_code string, indicator_label string,
    respondent_type string, value_pct decimal(5,2), year_prev_pct decimal(5,2), change_pp decimal(5,2),
    notes string""",
    key=("source_id",),
    numbered=True,
)

GENERATIONS = StoreTable(
    "stored_generations",
    """id bigint, source_id bigint, generation string, age_range string, indicator_code string,
    indicator_label string, value_pct decimal(5,2)""",
    key=("source_id",),
    numbered=True,
)

SECTORS = StoreTable(
    "stored_sectors",
    """id bigint, source_id bigint, sector string, indicator_code string, indicator_label string,
    value_pct decimal(5,2)""",
    key=("source_id",),
    numbered=True,
)

# Load audit log: one row per processed delivery, with its outcome and reason.
LEDGER = StoreTable(
    "ledger",
    """delivery_id bigint, source_code string, kind string, target string, delivered_at timestamp,
    run_no int, outcome string, reason string, n_deleted bigint, n_inserted bigint, remark string""",
    key=("delivery_id",),
    sorted_by=("source_code",),
)

# Per-source counts of the rows written to `INDICATORS`. A load recomputes them only for the sources it replaces.
SOURCE_COUNTS = StoreTable(
    "source_counts",
    """source_code string, n_rows bigint, n_countries bigint, n_indicators bigint, n_filled bigint,
    n_marked bigint, n_real_nulls bigint""",
    key=("source_code",),
)

# Extraction metrics for each report processed by a load.
REPORT_COUNTS = StoreTable(
    "report_counts",
    """delivery_id bigint, n_rows bigint, n_filled bigint, n_out_of_range bigint, n_repeated bigint,
    n_outliers bigint""",
    key=("delivery_id",),
)

DATA_TABLES = (SOURCES, INDICATORS, GLOBALS, GENERATIONS, SECTORS)

# Target table for each delivery kind. A delivery replaces its source's rows in that table.
TARGETS = {
    "market": INDICATORS,
    "report": INDICATORS,
    "global": GLOBALS,
    "generation": GENERATIONS,
    "sector": SECTORS,
}

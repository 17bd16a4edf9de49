"""DuckDB SQL for the results of ``exports``."""

from motivemap.plans.dataset_sql import POSITIONED
from motivemap.sources.schemas import CLASSIFIED_APPS

_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" if dtype == "string" else name
    for name, dtype in CLASSIFIED_APPS.items()
)

JOINT_ROWS = f"SELECT {_ROUND_TRIP_COLUMNS} FROM ({POSITIONED})"

SPLIT_ROWS = f"""
SELECT lower(unnest([psychographic_class, motivational_driver])) || '_apps' AS output_name, *
FROM ({JOINT_ROWS})
"""

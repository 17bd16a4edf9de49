"""DuckDB SQL for the results of ``reduction``."""

from motivemap.plans.dataset_sql import VECTORS

COVARIANCE = f"""
WITH firsts AS (SELECT vector, unnest(range(1, 65))::INT AS i FROM ({VECTORS})),
pairs AS (SELECT *, unnest(range(1, 65))::INT AS j FROM firsts)
SELECT i, j, covar_samp(vector[i], vector[j]) AS covariance FROM pairs GROUP BY 1, 2
HAVING count(*) > 1
"""

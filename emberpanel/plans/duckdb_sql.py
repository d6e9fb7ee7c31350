"""Common table expressions for the DuckDB reference SQL of the jobs.

The reference SQL runs over the landed tables registered as views under their own
names. It states each result the plain way (explode and pivot, every edge of every
candidate unit, window frames), independently of the Spark plans it checks.
"""

from __future__ import annotations


def pad(expr: str) -> str:
    """Trim and left-pad a code to 7 characters; longer codes unchanged."""
    return f"(CASE WHEN length(trim({expr})) >= 7 THEN trim({expr}) ELSE lpad(trim({expr}), 7, '0') END)"


RAW_CODE = "coalesce(properties['codarea'], properties['CD_MUN'], properties['id'], properties['code'])"
RAW_NAME = "coalesce(properties['NM_MUN'], properties['name'], properties['nome'])"

FEATURES = f"""
features AS (
  SELECT feature_id, state_code, {RAW_CODE} AS raw_code, {pad(RAW_CODE)} AS unit_id,
         coalesce(trim({RAW_NAME}), {pad(RAW_CODE)}) AS name,
         TRY_CAST(properties['AREA_KM2'] AS DOUBLE) AS area_km2,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS parts
  FROM boundaries
),
units AS (
  SELECT * FROM features WHERE unit_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY feature_id) = 1
),
rings AS (
  SELECT u.unit_id, pn.i AS part_no, rn.j AS ring_no, u.parts[pn.i][rn.j] AS ring
  FROM units u,
       LATERAL (SELECT unnest(generate_series(1, len(u.parts))) AS i) pn,
       LATERAL (SELECT unnest(generate_series(1, len(u.parts[pn.i]))) AS j) rn
),
edges AS (
  SELECT * FROM (
    SELECT unit_id, part_no, ring_no,
           ring[k][1] AS x1, ring[k][2] AS y1,
           ring[k % len(ring) + 1][1] AS x2, ring[k % len(ring) + 1][2] AS y2
    FROM rings, LATERAL (SELECT unnest(generate_series(1, len(ring))) AS k) kk
  ) WHERE NOT (x1 = x2 AND y1 = y2)
),
ring_sums AS (
  SELECT unit_id, part_no, ring_no,
         sum(x1 * y2 - x2 * y1) AS a,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) AS mx,
         sum((y1 + y2) * (x1 * y2 - x2 * y1)) AS my
  FROM edges GROUP BY ALL
),
centroids AS (
  SELECT unit_id,
         sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * sign(a) * mx)
           / (3 * sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * abs(a))) AS lon,
         sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * sign(a) * my)
           / (3 * sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * abs(a))) AS lat
  FROM ring_sums GROUP BY unit_id
),
unit_rows AS (
  SELECT u.unit_id, u.name, u.state_code, s.state_name, c.lon, c.lat, u.parts, u.area_km2
  FROM units u LEFT JOIN states s USING (state_code) LEFT JOIN centroids c USING (unit_id)
)"""

OBS = ("latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite, "
       "instrument, confidence, version, bright_ti5, frp, daynight")

CLEAN = f"""
clean AS (
  SELECT {OBS}, window_id, landed_at FROM detections
  WHERE confidence IS DISTINCT FROM 'l'
    AND longitude BETWEEN -58.5 AND -46.0 AND latitude BETWEEN -9.9 AND 2.7
  QUALIFY row_number() OVER (PARTITION BY {OBS} ORDER BY landed_at, window_id) = 1
)"""

# Needs FEATURES and CLEAN before it.
LOCATED = """
clean_ids AS (SELECT row_number() OVER () AS pid, * FROM clean),
unit_boxes AS (
  SELECT unit_id, min(least(x1, x2)) AS bx0, max(greatest(x1, x2)) AS bx1,
         min(least(y1, y2)) AS by0, max(greatest(y1, y2)) AS by1
  FROM edges GROUP BY unit_id
),
candidates AS (
  SELECT p.pid, p.longitude AS px, p.latitude AS py, b.unit_id
  FROM clean_ids p JOIN unit_boxes b
    ON p.longitude BETWEEN b.bx0 AND b.bx1 AND p.latitude BETWEEN b.by0 AND b.by1
),
tests AS (
  SELECT c.pid, c.unit_id,
    sum(CASE WHEN ((e.y1 > c.py) <> (e.y2 > c.py))
              AND ((c.px - e.x1) * abs(e.y2 - e.y1) < (e.x2 - e.x1) * (c.py - e.y1) * sign(e.y2 - e.y1))
        THEN 1 ELSE 0 END) AS crossings,
    bool_or((c.px - e.x1) * (e.y2 - e.y1) = (e.x2 - e.x1) * (c.py - e.y1)
            AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM candidates c JOIN edges e USING (unit_id)
  GROUP BY c.pid, c.unit_id
),
located AS (
  SELECT p.*, t.unit_id, CAST(date_trunc('month', p.acq_date) AS DATE) AS data
  FROM clean_ids p JOIN tests t USING (pid)
  WHERE t.crossings % 2 = 1 AND NOT t.on_edge
),
counts AS (
  SELECT unit_id, data, count(*) AS focos FROM located GROUP BY unit_id, data
)"""

# Needs FEATURES before it.
CLIMATE = f"""
cells AS (
  SELECT {pad('unit_code')} AS unit_id, v.key AS var, m.key AS k, m.value AS val
  FROM climate_responses, LATERAL (SELECT unnest(map_entries(parameter)) AS v) vv,
       LATERAL (SELECT unnest(map_entries(vv.v.value)) AS m) mm
  QUALIFY rank() OVER (PARTITION BY {pad('unit_code')}, m.key ORDER BY landed_at DESC, response_id DESC) = 1
),
climate AS (
  SELECT make_date(CAST(substr(k, 1, 4) AS INT), CAST(substr(k, 5, 2) AS INT), 1) AS data,
         max(CASE WHEN var = 'T2M' THEN nullif(val, -999.0) END) AS T2M,
         max(CASE WHEN var = 'T2M_MAX' THEN nullif(val, -999.0) END) AS T2M_MAX,
         max(CASE WHEN var = 'PRECTOTCORR' THEN nullif(val, -999.0) END) AS PRECTOTCORR,
         max(CASE WHEN var = 'RH2M' THEN nullif(val, -999.0) END) AS RH2M,
         max(CASE WHEN var = 'WS2M' THEN nullif(val, -999.0) END) AS WS2M,
         max(CASE WHEN var = 'ALLSKY_SFC_SW_DWN' THEN nullif(val, -999.0) END) AS ALLSKY_SFC_SW_DWN,
         c.unit_id, any_value(u.name) AS name
  FROM cells c LEFT JOIN units u USING (unit_id)
  WHERE length(k) = 6 AND TRY_CAST(substr(k, 1, 4) AS INT) IS NOT NULL
    AND TRY_CAST(substr(k, 5, 2) AS INT) BETWEEN 1 AND 12
  GROUP BY c.unit_id, k
)"""

# Needs CLIMATE and LOCATED before it.
BASE_PANEL = """
base AS (
  SELECT c.*, CAST(coalesce(m.focos, 0) AS BIGINT) AS focos
  FROM climate c LEFT JOIN counts m USING (unit_id, data)
)"""


def feature_panel_cte(source: str = "base", cutoff: str = "2023-01-01", q: float = 0.75) -> str:
    """Feature panel over ``source`` as CTE ``panel``; ``all_rows`` also has the rows with NULLs that it drops."""
    return f"""
lagged AS (
  SELECT unit_id, name, data, T2M, T2M_MAX, PRECTOTCORR, RH2M, WS2M, ALLSKY_SFC_SW_DWN, focos,
    lag(focos, 1) OVER w AS focos_lag1, lag(focos, 2) OVER w AS focos_lag2, lag(focos, 3) OVER w AS focos_lag3,
    ((lag(focos, 3) OVER w + lag(focos, 2) OVER w) + lag(focos, 1) OVER w) / 3.0 AS focos_media3m,
    lag(T2M, 1) OVER w AS T2M_lag1, lag(T2M_MAX, 1) OVER w AS T2M_MAX_lag1,
    lag(PRECTOTCORR, 1) OVER w AS PRECTOTCORR_lag1, lag(RH2M, 1) OVER w AS RH2M_lag1,
    lag(WS2M, 1) OVER w AS WS2M_lag1, lag(ALLSKY_SFC_SW_DWN, 1) OVER w AS ALLSKY_SFC_SW_DWN_lag1,
    (lag(PRECTOTCORR, 3) OVER w + lag(PRECTOTCORR, 2) OVER w) + lag(PRECTOTCORR, 1) OVER w AS precip_acum3m,
    CAST(month(data) AS INT) AS mes, CAST(quarter(data) AS INT) AS trimestre,
    coalesce(quantile_cont(CASE WHEN data < DATE '{cutoff}' THEN focos END, {q})
             OVER (PARTITION BY unit_id), 1.0) AS threshold_mun,
    lead(focos, 1) OVER w AS next_focos
  FROM {source}
  WINDOW w AS (PARTITION BY unit_id ORDER BY data)
),
all_rows AS (
  SELECT * EXCLUDE (next_focos), CAST(coalesce(next_focos > threshold_mun, false) AS INT) AS target FROM lagged
),
panel AS (
  SELECT * FROM all_rows
  WHERE unit_id IS NOT NULL AND name IS NOT NULL AND data IS NOT NULL
    AND T2M IS NOT NULL AND T2M_MAX IS NOT NULL AND PRECTOTCORR IS NOT NULL AND RH2M IS NOT NULL
    AND WS2M IS NOT NULL AND ALLSKY_SFC_SW_DWN IS NOT NULL AND focos_lag3 IS NOT NULL
    AND T2M_lag1 IS NOT NULL AND T2M_MAX_lag1 IS NOT NULL AND PRECTOTCORR_lag1 IS NOT NULL
    AND RH2M_lag1 IS NOT NULL AND WS2M_lag1 IS NOT NULL AND ALLSKY_SFC_SW_DWN_lag1 IS NOT NULL
    AND precip_acum3m IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


PANEL_PREFIX = with_ctes(FEATURES, CLEAN, LOCATED, CLIMATE, BASE_PANEL, feature_panel_cte())

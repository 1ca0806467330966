"""Reference SQL (DuckDB dialect) for the stored-GeoJSON queries.

Coordinate pairs are taken from the serialised coordinates by a pattern, an
approach independent of the typed four-deep parsing of the Spark jobs.
"""

FEATURE_BOUNDING_BOXES_SQL = """
WITH docs AS (
  SELECT doc_id, body FROM geo_docs
  WHERE body IS NOT NULL AND json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
),
feats AS (
  SELECT d.doc_id, CAST(f.key AS INTEGER) AS feature_no,
         CAST(json_extract(f.value, '$.geometry.coordinates') AS VARCHAR) AS coords
  FROM docs d, json_each(json_extract(d.body, '$.features')) f
),
pairs AS (
  SELECT doc_id, feature_no,
    list_transform(regexp_extract_all(coalesce(coords, ''), '\\[\\s*(-?[0-9.eE+-]+)\\s*,\\s*(-?[0-9.eE+-]+)\\s*[,\\]]', 1), lambda v: CAST(v AS DOUBLE)) AS xs,
    list_transform(regexp_extract_all(coalesce(coords, ''), '\\[\\s*(-?[0-9.eE+-]+)\\s*,\\s*(-?[0-9.eE+-]+)\\s*[,\\]]', 2), lambda v: CAST(v AS DOUBLE)) AS ys
  FROM feats
),
per AS (
  SELECT doc_id, feature_no, CAST(len(xs) AS BIGINT) AS n_vertices, list_min(xs) AS min_x, list_min(ys) AS min_y,
         list_max(xs) AS max_x, list_max(ys) AS max_y FROM pairs
)
SELECT * FROM per
UNION ALL
SELECT doc_id, -1, CAST(sum(n_vertices) AS BIGINT), min(min_x), min(min_y), max(max_x), max(max_y) FROM per GROUP BY doc_id
"""

GEOJSON_FEATURE_INGEST_SQL = """
WITH docs AS (
  SELECT doc_id, company, kind, body FROM geo_docs
  WHERE body IS NOT NULL AND json_valid(body) AND json_extract_string(body, '$.type') = 'FeatureCollection'
),
feats AS (
  SELECT d.doc_id, d.company, d.kind, CAST(f.key AS INTEGER) AS feature_no, f.value AS feat
  FROM docs d, json_each(json_extract(d.body, '$.features')) f
)
SELECT doc_id, company, kind, feature_no, json_extract_string(feat, '$.geometry.type') AS geom_type,
  CAST(len(regexp_extract_all(coalesce(CAST(json_extract(feat, '$.geometry.coordinates') AS VARCHAR), ''), '\\[\\s*(-?[0-9.eE+-]+)\\s*,\\s*(-?[0-9.eE+-]+)\\s*[,\\]]', 1)) AS INTEGER) AS n_vertices,
  CAST(json_extract(feat, '$.geometry.coordinates') AS VARCHAR) AS coordinates,
  CAST(json_extract(feat, '$.properties') AS VARCHAR) AS properties
FROM feats
"""

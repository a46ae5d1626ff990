WITH RECURSIVE edges AS (
  SELECT p[1] AS src, p[2] AS dst
  FROM (SELECT regexp_split_to_array(line, '\s+') AS p FROM link_lines)
  WHERE len(p) >= 2 AND p[1] <> '' AND p[2] <> ''
),
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges UNION SELECT src, src FROM edges UNION SELECT dst, dst FROM edges),
reached(vertex, component) USING KEY (vertex) AS (
  SELECT src, min(dst) FROM both_ways GROUP BY src
  UNION
  SELECT b.dst, min(r.component)
  FROM reached r JOIN both_ways b ON b.src = r.vertex JOIN recurring.reached old ON old.vertex = b.dst
  WHERE r.component < old.component
  GROUP BY b.dst
)
SELECT vertex, component, count(*) OVER (PARTITION BY component) AS size FROM reached

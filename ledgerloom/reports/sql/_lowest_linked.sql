-- Spreads the lowest node over holders(node, shared) until nothing changes. A null value links nothing.
hubs AS (SELECT DISTINCT node, min(node) OVER (PARTITION BY shared) AS hub FROM holders WHERE shared IS NOT NULL),
edges AS (SELECT node AS here, hub AS there FROM hubs UNION SELECT hub, node FROM hubs),
lowest_linked(node, lowest) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM holders
    UNION ALL
    SELECT there, min(changed.lowest)
    FROM lowest_linked changed JOIN edges ON here = changed.node
    JOIN recurring.lowest_linked known ON known.node = there
    WHERE changed.lowest < known.lowest GROUP BY there
)

SELECT i.id,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 1')::BIGINT AS r1,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 2')::BIGINT AS r2,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 3')::BIGINT AS r3,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 4')::BIGINT AS r4,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 5')::BIGINT AS r5,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 6')::BIGINT AS r6,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 7')::BIGINT AS r7,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 8')::BIGINT AS r8,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 9')::BIGINT AS r9,
       count(*) FILTER (WHERE r.resource_type = 'resource_type 10')::BIGINT AS r10,
       count(*) FILTER (WHERE r.resource_type IS NOT NULL AND r.resource_type NOT IN (
           'resource_type 1','resource_type 2','resource_type 3','resource_type 4','resource_type 5',
           'resource_type 6','resource_type 7','resource_type 8','resource_type 9','resource_type 10'))::BIGINT AS r_other
FROM incidents i LEFT JOIN incident_resources r ON r.id = i.id
GROUP BY i.id

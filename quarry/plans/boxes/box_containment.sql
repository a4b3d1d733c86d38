SELECT DISTINCT i.box_id AS inner_id, t.box_id, i.image_id
FROM char_boxes i JOIN char_boxes t ON t.image_id = i.image_id AND t.parent_id IS NULL
WHERE i.parent_id IS NOT NULL
  AND 2 * t.x1 <= i.x1 + i.x2 AND i.x1 + i.x2 <= 2 * t.x2
  AND 2 * t.y1 <= i.y1 + i.y2 AND i.y1 + i.y2 <= 2 * t.y2

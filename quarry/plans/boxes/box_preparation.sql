SELECT image_id, box_id, x1, y1, x2, y2,
       CASE WHEN y2 - y1 >= 20 THEN list_transform(coalesce(guesses, []), lambda g: translate(upper(g), '1025', 'IOZS'))
            ELSE []::VARCHAR[] END AS letters
FROM char_boxes
WHERE parent_id IS NULL AND x2 - x1 < 200 AND y2 - y1 < 200

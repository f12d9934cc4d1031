"""DuckDB reference queries for ``image_preparation``."""

from __future__ import annotations

IMAGE_STATUSES = """
    SELECT image_id, label, len(pixels)::INT AS pixel_count,
           CASE WHEN pixels IS NULL THEN 'no_pixels'
                WHEN len(pixels) != 784 THEN 'wrong_size'
                WHEN len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) < 784 THEN 'bad_pixel'
                WHEN label IS NULL THEN 'unlabelled'
                WHEN label NOT BETWEEN 0 AND 9 THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM digit_images"""

VALID_IMAGES = """(
    SELECT * FROM digit_images
    WHERE len(pixels) = 784 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = 784)"""

_PIXELS = f"""(
    SELECT image_id, label, unnest(range(784))::INT AS pixel_no, unnest(pixels) AS pixel
    FROM {VALID_IMAGES})"""

PIXEL_SCALER = f"""
    SELECT pixel_no, count(*) AS image_count, avg(pixel) AS pixel_mean,
           CASE WHEN min(pixel) = max(pixel) THEN 1 ELSE stddev_pop(pixel) END AS pixel_scale
    FROM {_PIXELS}
    WHERE label BETWEEN 0 AND 9
    GROUP BY pixel_no"""

STANDARDIZED_GRIDS = f"""
    SELECT image_id, label, list(cells ORDER BY row_no) AS grid
    FROM (SELECT image_id, label, pixel_no // 28 AS row_no,
                 list([((pixel - pixel_mean) / pixel_scale)::FLOAT] ORDER BY pixel_no) AS cells
          FROM {_PIXELS} LEFT JOIN ({PIXEL_SCALER}) USING (pixel_no)
          GROUP BY ALL)
    GROUP BY ALL"""

POOLED_IMAGES = f"""
    SELECT image_id, label, list(greatest ORDER BY block_no) AS pooled
    FROM (SELECT image_id, label, pixel_no // 56 * 14 + pixel_no % 28 // 2 AS block_no,
                 max(pixel) AS greatest
          FROM {_PIXELS}
          GROUP BY ALL)
    GROUP BY ALL"""

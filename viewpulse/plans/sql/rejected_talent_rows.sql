-- include: base
SELECT page_id, vals AS cells, CAST(len(vals) AS INTEGER) AS n_values FROM row_values WHERE len(vals) <> 4

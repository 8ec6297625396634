SELECT * FROM {{typed_lines}} WHERE season BETWEEN 2010 AND 2024

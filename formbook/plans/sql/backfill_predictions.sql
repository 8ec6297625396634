WITH frame AS (SELECT * FROM {{serving_features}} WHERE week IS NOT NULL) SELECT * FROM {{report}}

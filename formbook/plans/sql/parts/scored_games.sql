-- Every regular-season game with the saved model's pick, from the history of its own season.
WITH frame AS {{serving_features}} SELECT * FROM {{scored}}

-- The time in the surrounding row's gameday, if it has one of the two accepted forms.
SELECT CASE WHEN regexp_full_match(gameday, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(gameday, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END

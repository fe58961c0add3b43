map_from_entries([(key, try_cast(trim(record ->> ('/' || key), ${white_space}) AS DECIMAL(18, 2)))
                  FOR key IN json_keys(record)
                  IF regexp_full_match(trim(record ->> ('/' || key), ${white_space}), ${numeric})])

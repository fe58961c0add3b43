(SELECT inv_mast_uid, unnest(locations, recursive := true) FROM inv_mast)

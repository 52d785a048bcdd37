"""Named jobs taking (spark, data_dir); each module states SQL for the results it can describe exactly."""

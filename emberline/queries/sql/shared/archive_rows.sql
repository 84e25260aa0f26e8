-- The records of the readable yearly files, aligned by name and typed.
SELECT line_id, firms_sensor, country, file_year,
       nullif(try_cast(fields[list_position(header, 'latitude')] AS DOUBLE), 'NaN') AS latitude,
       nullif(try_cast(fields[list_position(header, 'longitude')] AS DOUBLE), 'NaN') AS longitude,
       nullif(fields[list_position(header, 'acq_date')], '') AS acq_date,
       try_cast(fields[list_position(header, 'acq_time')] AS INTEGER) AS acq_time,
       nullif(try_cast(fields[list_position(header, 'brightness')] AS DOUBLE), 'NaN') AS brightness,
       nullif(try_cast(fields[list_position(header, 'bright_ti4')] AS DOUBLE), 'NaN') AS bright_ti4,
       nullif(fields[list_position(header, 'confidence')], '') AS confidence,
       nullif(try_cast(fields[list_position(header, 'frp')] AS DOUBLE), 'NaN') AS frp
FROM {{yearly_files}} JOIN {{archive_records}} USING (file_id) WHERE readable

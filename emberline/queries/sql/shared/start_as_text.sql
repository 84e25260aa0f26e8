-- A scene's start, with its fraction unless that is zero.
replace(strftime(epoch_ms(start_ms), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')

'%Y-%m-%dT%H:%M:%S.%gZ'

WITH {{staging}}
SELECT * FROM stg_users

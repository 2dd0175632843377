SELECT DISTINCT * FROM change_messages

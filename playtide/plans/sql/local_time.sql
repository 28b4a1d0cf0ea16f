(CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND time_text NOT LIKE '0000%'
      THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') + INTERVAL 5 HOUR END)

(CASE WHEN regexp_full_match(time_text,
               '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
           AND time_text NOT LIKE '0000%'
      THEN make_timestamp(epoch_us(try_cast(
               if(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), time_text, time_text || 'Z') AS TIMESTAMPTZ))) END)

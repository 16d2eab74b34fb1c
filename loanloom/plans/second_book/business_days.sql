SELECT calendar_date AS business_day FROM business_calendar WHERE isodow(calendar_date) <= 5 AND NOT is_holiday

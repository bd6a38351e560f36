-- uses: text_mails
SELECT check_day, subject, body FROM text_mails WHERE NOT checked AND isodow(check_day) <= 5

-- uses: text_mails
SELECT check_day, subject, body FROM text_mails

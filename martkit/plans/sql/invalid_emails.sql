-- Shoppers whose trimmed e-mail is not a well-formed address.
SELECT shopper_id, email FROM shoppers
WHERE email IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(email, '^\s+|\s+$', '', 'g'), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')

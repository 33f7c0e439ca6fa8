-- Exchange code of each ticket: the code of the highest-ordinal entry with exactly that name.
SELECT t.ticket_id, t.exchange_name, x.code AS exchange_code
FROM order_tickets t
LEFT JOIN (SELECT name, arg_max(code, ordinal) AS code FROM exchanges GROUP BY name) x
  ON x.name = t.exchange_name

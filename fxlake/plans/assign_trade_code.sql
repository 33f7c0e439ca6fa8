-- Trade code of each ticket: the reject code for rejected statuses, FXA_10 when pending, else FXA_00.
SELECT ticket_id,
       CASE WHEN status IN ('REJECTED', 'REJECTED_EXPIRED') THEN reject_code
            WHEN status = 'PENDING_NEW' THEN 'FXA_10'
            ELSE 'FXA_00' END AS trade_code
FROM order_tickets

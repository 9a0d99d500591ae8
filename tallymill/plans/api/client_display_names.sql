-- uses: current_records
SELECT account_id, id AS client_id, if(name_field = 'id', id::VARCHAR, strings[name_field]) AS display_name, name_field
FROM (
    SELECT *, CASE WHEN strings['name'] != '' THEN 'name' WHEN strings['companyName'] != '' THEN 'companyName'
                   WHEN strings['clientName'] != '' THEN 'clientName' ELSE 'id' END AS name_field
    FROM current_records WHERE endpoint = '/clients'
)

-- Each record with the sector that its role node stands for.
SELECT *,
       CASE role_node_uid
           WHEN '43bc1534-201c-416b-a348-e5866d69dddb' THEN 'agriculture'
           WHEN 'db7b9be0-76bc-497e-a4ee-9334ec2429d2' THEN 'lulucf'
           WHEN '3665c27e-d055-47d7-8393-5f934f3ced9d' THEN 'energy'
           WHEN 'fed65b84-cdad-4e38-8848-ea6af3c391bc' THEN 'ippu'
           WHEN 'b1e41219-79a2-493d-ba97-de0e4d7f9d0f' THEN 'waste'
       END AS sector
FROM raw_catalogo
